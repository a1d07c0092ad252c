"""Compare a Spark DataFrame with a DuckDB result as multisets of normalised rows."""

import datetime as dt
from decimal import Decimal

import duckdb

TABLES = ["booking_rows", "export_files", "price_book", "price_edits"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def norm(v, struct_dicts=False):
    """Normalise one value; DuckDB structs arrive as dicts, Spark structs as rows."""
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, Decimal):
        return ("d", str(v.normalize()) if v == v else "nan")
    if isinstance(v, dict):
        if struct_dicts:
            return tuple(norm(x, struct_dicts) for x in v.values())
        return ("m", tuple(sorted((norm(k), norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return tuple(norm(x, struct_dicts) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, struct_dicts) for x in v)
    return v


def rows_of_spark(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql):
    cur = con.execute(sql)
    is_map = [str(d[1]).upper().startswith("MAP") for d in cur.description]
    rows = cur.fetchall()
    return sorted((tuple(norm(x, not m) for x, m in zip(r, is_map)) for r in rows), key=repr)


def differences(spark_rows, duck_rows, limit=5):
    from collections import Counter
    a, b = Counter(spark_rows), Counter(duck_rows)
    only_spark = list((a - b).elements())[:limit]
    only_duck = list((b - a).elements())[:limit]
    return only_spark, only_duck
