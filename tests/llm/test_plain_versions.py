"""Language distances, quality scores and pipeline stages against plain versions, on invented texts."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticketbook.llm import language_id, quality


def plain_ranks(text, size=language_id.PROFILE_SIZE):
    """N-grams by falling count; equal ones by their code points, shorter ones first."""
    words = "".join(c.lower() if c.isalpha() else " " for c in f" {text} ").split()
    padded = " " + " ".join(words) + " " if words else " "
    grams = Counter(c for c in padded if c != " ")
    grams.update(padded[k : k + 2] for k in range(len(padded) - 1))
    grams.update(padded[k : k + 3] for k in range(len(padded) - 2) if padded[k + 1] != " ")
    value = {gram: sum(ord(c) << 21 * (len(gram) - 1 - k) for k, c in enumerate(gram)) for gram in grams}
    return sorted(grams, key=lambda gram: (-grams[gram], value[gram]))[:size]


def test_languages_equal_plain_distances(spark):
    learned = {"en": "The queen of the moor and the king were at sea.", "de": "Die Königin und der König über dem Moor.", "fr": "La reine et le roi à la mer."}
    rows = [(k, text, name) for k, (name, text) in enumerate(learned.items())]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = ["the sea", "über der See", "à la reine!", "Straße 12", "x", "ÉÈ", "12 ?", "", None, "the KING and der König " * 500]
    found = language_id.identified_languages(spark.createDataFrame(list(enumerate(asked)), "doc_id bigint, text string"), profiles)
    ranks = {name: {gram: k for k, gram in enumerate(plain_ranks(text))} for name, text in learned.items()}
    for row in found.collect():
        grams = plain_ranks(asked[row.doc_id] or "")
        if not any(c.isalpha() for c in asked[row.doc_id] or ""):
            assert (row.lang_pred, row.score) == ("und", 0.0)
            continue
        size = language_id.PROFILE_SIZE
        distances = {name: sum(min(abs(own[gram] - k), size) if gram in own else size for k, gram in enumerate(grams)) for name, own in ranks.items()}
        assert row.lang_pred == min(sorted(distances), key=distances.get)
        assert row.score == pytest.approx(1 - min(distances.values()) / (size * len(grams)))


def test_quality_scores_equal_sums_over_pairs():
    random = np.random.default_rng(3)
    model = quality.QualityModel(0.3, random.normal(size=50), random.normal(size=(50, 4)))
    documents = [(random.choice(50, size, replace=False), random.normal(size=size)) for size in (1, 2, 17, 50)]
    slots, values = (np.concatenate([x[k] for x in documents]) for k in (0, 1))
    starts = np.cumsum([0] + [len(x[0]) for x in documents])[:-1]
    for score, (own, x) in zip(model.raw_scores(slots, values, starts)[0], documents):
        pairs = sum(model.factors[own[i]] @ model.factors[own[j]] * x[i] * x[j] for i, j in combinations(range(len(own)), 2))
        assert score == pytest.approx(model.bias + model.weights[own] @ x + pairs)


WORDS = "river stone lamp green walk seven cloud paper under moon bright table winter sing garden quiet road glass bread open".split()


def prose(seed, count):
    return " ".join(np.random.default_rng(seed).choice(WORDS, count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels and a benchmark for the invented documents below."""
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.conf.set("spark.checkpoint.dir", spark.sparkContext.getCheckpointDir())
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 4 > 0), 0) for k in range(300)], "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, f"{prose(9001, 30)}. {prose(9002, 12)}"), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def documents_of(spark, texts, length="n_chars bigint"):
    rows = [(k, text, "en", None, len(text) if text else None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id bigint, text string, lang string, source string, {length}")


def ids(table):
    return {row.doc_id for row in table.select("doc_id").collect()}


def test_each_stage_removes_what_it_should(spark, folder):
    import corpus_pipeline as pipeline

    junk = [prose(k, 60) if k % 4 else "### ".join(prose(k, 60).split()) for k in range(400)]
    kept = ids(pipeline.good_quality(spark, documents_of(spark, junk), folder))
    assert len({k for k in range(300, 400) if k % 4} - kept) <= 2 and len({k for k in range(300, 400) if not k % 4} & kept) <= 2

    copies = [prose(1, 80), prose(2, 80), prose(1, 80) + " again", prose(1, 80), None, "", None]
    assert ids(pipeline.one_of_each(spark, documents_of(spark, copies), folder)) == {0, 1, 4, 5, 6}

    leaked = [prose(3, 80), f"{prose(4, 50)} {prose(9001, 30)}. {prose(9002, 12)} {prose(5, 50)}", None, ""]
    assert ids(pipeline.decontaminated(spark, documents_of(spark, leaked), folder)) == {0, 2, 3}

    # A made-up password.
    hidden = documents_of(spark, ["password = abcdefghijkl123", "no secret", None], "size bigint")
    clean = {row.doc_id: row for row in pipeline.without_secrets(spark, hidden, folder).collect()}
    assert "abcdefghijkl123" not in clean[0].text and clean[1].text == "no secret" and clean[2].text is None and clean[0].size == hidden.first().size


def test_stages_take_repeated_rows_and_empty_tables(spark, folder):
    import corpus_pipeline as pipeline

    twice = documents_of(spark, [prose(1, 80), prose(2, 80), None])
    twice = twice.union(twice).withColumn("extra", F.lit("x"))
    for name, stage in pipeline.STAGES:
        some, none = stage(spark, twice, folder), stage(spark, twice.limit(0), folder)
        assert none.count() == 0 and some.count() > 0, name
        if name != "packing":
            assert some.columns == none.columns == twice.columns, name
            assert ids(some) == {0, 1, 2} or name == "quality", name
