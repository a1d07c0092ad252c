"""The row manifest, phrase collocations and quality rules against plain versions, on invented rows with odd cases."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketbook.llm import collocations, merkle, quality_rules

# "tree", "n", "key" and "word" are names that the operators use themselves.
SCHEMA = "doc_id bigint, text string, lang string, source string, tree string, n int, key double, word string"
WORDS = "river stone lamp green walk seven cloud paper under moon".split()


def prose(seed, count):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def documents(spark):
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    texts = [None, "", " \t\n", "Word", "a" * 3000, "naïve Straße; 東京 🙂! Ends.\n\n", "New York, New York. New York", prose(1, 40), prose(1, 40), prose(2, 5_000)]
    texts += [prose(k, 30) + (".\n" if k % 3 else " ") + prose(k + 1, 20).upper() for k in range(300)]
    rows = [(k, text, ("en", "fr", None)[k % 3], None if k % 50 == 7 else "hot" if k % 4 else f"s{k % 8}", "x", 1, 0.5, "w") for k, text in enumerate(texts)]
    rows += rows[5:9] + [(None, "no id", "en", "hot", "x", 1, 0.5, "w")]  # repeated rows and a row without an id
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark, documents):
    return spark.createDataFrame([], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each leaf the siblings before and after its path, level by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, own):
            first = k - k % 16
            path.append(("".join(nodes[first:k]), "".join(nodes[k + 1 : first + 16])))
        own = [k // 16 for k in own]
        nodes = [sha("".join(nodes[k : k + 16])) for k in range(0, len(nodes), 16)]
    return nodes[0], paths


def manifest(rows):
    fields = [F.col("doc_id"), F.col("text")]
    changed = F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text"))
    return merkle.row_manifest(rows, F.col("source"), F.col("doc_id"), merkle.row_digest(fields), merkle.row_digest([fields[0], changed]))


def test_manifest_equals_plain_trees(documents, nothing):
    def leaf(number, text):
        return sha("".join("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (number, text)))

    groups = defaultdict(list)
    for row in documents.collect():
        now = row.text.upper() if row.text and row.doc_id is not None and row.doc_id % 2 == 0 else row.text
        groups[row.source].append((row.doc_id is not None, row.doc_id, leaf(row.doc_id, row.text), leaf(row.doc_id, now)))
    names = sorted(groups, key=lambda name: (name is not None, name))
    trees = [plain_tree([row[2] for row in sorted(groups[name])]) for name in names]
    root, tops = plain_tree([tree[0] for tree in trees])
    expected = []
    for name, (subroot, paths), top in zip(names, trees, tops):
        for (_, number, own, now), path in zip(sorted(groups[name]), paths):
            folded = now
            for before, after in path + top:
                folded = sha(before + folded + after)
            expected.append((number, own, subroot, root, sha("".join(a + b for a, b in path + top)), folded, folded == root))
    assert Counter(map(tuple, manifest(documents).collect())) == Counter(expected)
    assert manifest(nothing).count() == 0
    alone = manifest(documents.where("doc_id = 3")).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == sha("") and alone.verified


def test_log_positions_follow_completion():
    for leaves in (1, 2, 16, 17, 255, 257, 4097):
        written = []  # (level, index) in the order in which nodes are finished
        for k in range(leaves):
            written.append((0, k))
            for level in range(1, merkle.height(leaves) + 1):
                if (k + 1) % 16**level == 0 or k == leaves - 1:
                    written.append((level, k // 16**level))
        assert [int(merkle.log_positions(level, np.array([k]), leaves)[0]) for level, k in written] == list(range(len(written)))


def plain_collocations(rows, least=10):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    for lang, found in counts.items():
        longer = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        dropped = {part for phrase, a in longer.items() if len(phrase) == 3 for part in (phrase[:2], phrase[1:]) if 100 * a >= 50 * found[part]}
        scored = []
        for phrase, a in longer.items():
            if phrase not in dropped:
                score, k = min((1_000_000 * a * a // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase), found[phrase[:k]], found[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:2000], 1):
            yield lang, rank, phrase, -a, left, right, totals[lang], -score


def test_collocations_equal_plain_counts(documents, nothing, monkeypatch):
    expected = sorted(plain_collocations([(row.text, row.lang) for row in documents.collect()]))
    assert expected and sorted(map(tuple, collocations.collocations(documents).collect())) == expected
    # Other shards and a filter that lets most phrases through change nothing.
    monkeypatch.setattr(collocations, "FILTER_BITS", 64)
    assert sorted(map(tuple, collocations.collocations(documents.repartition(11)).collect())) == expected
    assert collocations.collocations(nothing).count() == 0


def test_index_extends_both_ways():
    ids = np.array([1, 2, 3, 0, 1, 2, 3, 1, 2, 0, 2, 3])
    index = collocations.PhraseIndex(ids)
    triples = Counter(tuple(ids[k : k + 3].tolist()) for k in range(len(ids) - 2) if 0 not in ids[k : k + 3])
    for first, second in (("left", "right"), ("right", "left"), ("left", "left"), ("right", "right")):
        found = index.extended(index.extended(index.words(), first), second)
        assert dict(zip(map(tuple, found["phrase"].tolist()), found["count"].tolist())) == triples


def test_rule_counts_equal_plain_ones(documents, nothing):
    rows = {}
    for row in quality_rules.text_statistics(documents.where("doc_id is not null")).collect():
        rows[row.doc_id] = row
    for row in documents.where("doc_id is not null").collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows, repeated = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7)), set()
        for k in range(len(words) - 7):
            if windows[tuple(words[k : k + 8])] > 1:
                repeated.update(range(k, k + 8))
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        plain = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(rows[row.doc_id])[1:6] == plain
    assert quality_rules.text_statistics(nothing).count() == 0


def test_rules_find_planted_junk_and_read_as_sql(spark, documents, nothing):
    random = np.random.default_rng(5)
    texts = [prose(k, 60) if k % 5 else " ".join(w + "###" for w in random.choice(WORDS, 60)) if k % 2 else " ".join([WORDS[k % 10]] * 60) for k in range(1000)]
    rows = spark.createDataFrame([(k, text) for k, text in enumerate(texts)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(k, int(k % 5 > 0)) for k in range(600)], "doc_id bigint, quality int")
    rules = quality_rules.quality_rules(rows, labels)
    judged = {row.doc_id: row.kept for row in quality_rules.judged_texts(rows, rules).collect()}
    assert np.mean([judged[k] == (k % 5 > 0) for k in range(600, 1000)]) > 0.98
    unlearned = quality_rules.quality_rules(rows, labels.where("quality = 1"))
    assert unlearned.rules == () and str(unlearned) == "keep the rest"
    kept = {row.doc_id: (row.base_failed, row.kept) for row in quality_rules.judged_texts(documents, unlearned).collect()}
    assert kept[0] == kept[1] == (True, False) and kept[7] == (False, True)
    assert quality_rules.judged_texts(nothing, rules).count() == 0


def test_expression_agrees_with_conditions(spark):
    rates = pd.DataFrame({"words": [1.0, 5.0, 9.0]})
    rule = quality_rules.DecisionList(((quality_rules.Condition("words", True, 2.0), quality_rules.Condition("words", False, 6.0)),))
    rows = spark.createDataFrame([(1,), (5,), (9,)], "n_words bigint")
    assert [row[0] for row in rows.select(rule.keeps()).collect()] == [True, False, True]
    assert quality_rules.covers(list(rule.rules[0]), rates).tolist() == [False, True, False]
