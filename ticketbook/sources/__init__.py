"""Readers and writers: landed exports, CSV exports, price books and sheets."""
