"""Test that each pipeline stage removes its target documents and preserves the clean ones."""

import random

import pytest

import corpus_pipeline
from hemline.llm.arrays import text_slices
from hemline.sources.workspace import materialize, get_shared_folder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import frame, collect_rows

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All rights reserved by the owner of this made-up site."
CLEAN, JUNK = range(300), range(300, 360)
COPY, REWRAPPED, LEAKING, LONG, ONE_NEW_LINE = range(400, 405)


def write_inputs(spark, input_dir, texts, trusted_ids, benchmark_texts):
    rows = [
        {"doc_id": n, "text": text, "n_chars": text and len(text) or 0}
        for n, text in texts
    ]
    labels = [{"doc_id": n, "quality": 1} for n in trusted_ids]
    tables = {
        "documents": add_conflicting_columns(
            frame(spark, DOCUMENTS, rows), "row", "n_removed", "score"
        ),
        "labels": frame(spark, "doc_id long, quality int", labels),
        "benchmark": frame(
            spark,
            "item_id long, text string",
            ({"text": text} for text in benchmark_texts),
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(input_dir / f"{name}.parquet"))
    return str(input_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the pipeline's input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(20)
    benchmark_text = generate_text(rng, 30)
    texts = {
        n: f"{generate_text(rng, 60)}\n{generate_text(rng, rng.randint(10, 90))}"
        for n in CLEAN
    }
    texts |= {n: f"{texts[n]}\n{FOOTER}" for n in range(10, 40)}
    texts |= {n: generate_text(rng, 80).replace(" ", "### ") for n in JUNK}
    words = texts[1].split()
    texts[COPY] = texts[0]
    texts[REWRAPPED] = "\n".join(
        " ".join(words[n : n + 7]) for n in range(0, len(words), 7)
    )
    texts[LEAKING] = (
        f"{generate_text(rng, 60)} {benchmark_text} {generate_text(rng, 60)}"
    )
    texts[ONE_NEW_LINE] = f"{texts[2]}\n{generate_text(rng, 6)}"
    texts[LONG] = generate_text(rng, 20_000)
    rows = [
        *texts.items(),
        *enumerate(EDGE_CASE_TEXTS, 500),
        (None, generate_text(rng, 90)),
        (7, texts[7]),
    ]
    trusted_ids = [*CLEAN[::2], LONG]
    input_dir = write_inputs(
        spark, tmp_path_factory.mktemp("corpus"), rows, trusted_ids, [benchmark_text]
    )

    docs = spark.read.parquet(f"{input_dir}/documents.parquet")
    results = {"input": collect_rows(docs)}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, input_dir))
        results[name] = collect_rows(docs)
    return results


def test_each_stage_removes_expected_documents(stages):
    ids = [
        {row["doc_id"] for row in rows} - {*range(500, 600)} for rows in stages.values()
    ]
    removed = [before - after for before, after in zip(ids, ids[1:])]
    assert removed == [set(JUNK), {COPY, ONE_NEW_LINE}, {REWRAPPED}, {LEAKING}, set()]


def test_duplicate_line_is_kept_only_in_first_document(stages):
    rows = stages["decontamination"]
    assert [row["doc_id"] for row in rows if FOOTER in (row["text"] or "")] == [10]
    assert all(
        row["n_chars"] == len(row["text"]) for row in rows if row["text"] is not None
    )


def test_stages_before_packing_preserve_columns(stages):
    *tables, pieces = stages.values()
    assert all(list(rows[0]) == list(tables[0][0]) for rows in tables)
    assert {row["n_removed"] for row in tables[-1]} == {"clutter"}
    assert sum(piece["start"] == 0 for piece in pieces) == len(tables[-1])


def test_each_stage_handles_blank_texts_and_ties(spark, tmp_path):
    text = generate_text(random.Random(29), 40)
    input_dir = write_inputs(spark, tmp_path, [], [], [text])
    blank_rows = [(1, None), (2, ""), (3, " \n")]
    docs = documents(spark, [*blank_rows, (5, text), (4, text)])
    results = (stage(spark, docs, input_dir) for _, stage in corpus_pipeline.STAGES)
    *filtered_dfs, pieces = (df.orderBy("doc_id") for df in results)
    assert [df.collect() for df in filtered_dfs] == [
        [*blank_rows, (4, text), (5, text)],
        [*blank_rows, (4, text)],
        [*blank_rows, (4, text)],
        blank_rows,
    ]
    null_piece, empty_piece, whitespace_piece, original, duplicate = pieces.select(
        "length", "ids_crc32"
    ).collect()
    assert (
        1 == null_piece.length == empty_piece.length < whitespace_piece.length
        and original == duplicate
    )


def test_empty_input_returns_no_pieces_and_cleans_up_intermediates(spark, tmp_path):
    before = get_shared_folder(spark).names_starting("hemline-work-")
    assert corpus_pipeline.run(
        spark, write_inputs(spark, tmp_path, [], [], [])
    ).isEmpty()
    assert (
        len(get_shared_folder(spark).names_starting("hemline-work-")) == len(before) + 1
    )


def test_packing_limits_batch_memory(spark, monkeypatch, tmp_path):
    def checked_slices(batches, max_bytes):
        for batch in batches:
            if batch.nbytes > 5 << 20:
                raise MemoryError(f"a batch of {batch.nbytes} bytes")
            yield from text_slices([batch], max_bytes)

    monkeypatch.setattr("hemline.llm.packing.text_slices", checked_slices)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat(' word', 5000) AS text")
    original_conf = spark.conf.getAll
    pieces = corpus_pipeline.pack_sequences(spark, docs, str(tmp_path))
    assert pieces.selectExpr("sum(length)").first()[0] == 400 * 5001
    assert spark.conf.getAll == original_conf


def test_classifier_limits_batch_memory(spark, monkeypatch, tmp_path):
    def checked_slices(batches, max_bytes):
        if (n_bytes := sum(batch.nbytes for batch in batches)) > 5 << 20:
            raise MemoryError(f"a batch of {n_bytes} bytes")
        return text_slices(batches, max_bytes)

    monkeypatch.setattr("hemline.llm.quality_classifier.text_slices", checked_slices)
    ids = spark.range(400, numPartitions=1)
    docs = ids.selectExpr("id AS doc_id", "repeat(' word', 5000) || id AS text")
    input_dir = write_inputs(spark, tmp_path, [], [], [])
    assert corpus_pipeline.keep_good_documents(spark, docs, input_dir).count() == 400
