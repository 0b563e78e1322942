from __future__ import annotations

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    generate_text,
    make_documents_from_rows,
)
from tests.support import read_rows
from viewcast.llm import quality_classifier
from viewcast.llm.attention import AttentionNetwork
from viewcast.llm.passages import PASSAGE_WORDS, extract_passage_bags
from viewcast.llm.quality_classifier import (
    FitSettings,
    drop_rejected,
    fit_classifier,
    load_classifier,
    save_classifier,
    score_documents,
)
from viewcast.llm.queries import quality_scores
from viewcast.small_tables import create_small_dataframe


def generate_noisy_text(seed: int, noise_index: int | None, n_passages: int = 6) -> str:
    """Generate synthetic text, corrupting the passage at ``noise_index`` if one is given."""
    passages = [generate_text(PASSAGE_WORDS, (seed, i)) for i in range(n_passages)]
    if noise_index is not None:
        passages[noise_index] = passages[noise_index].replace(" ", "$$$ ")
    return " ".join(passages)


def make_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark) -> AttentionNetwork:
    texts = [generate_noisy_text(n, None if n % 2 else n // 2 % 6) for n in range(200)]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(200)])
    return fit_classifier(
        make_documents_from_texts(spark, texts), labels, FitSettings(n_steps=300)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = AttentionNetwork(
        *(rng.normal(0, 0.3, w.shape) for w in AttentionNetwork.untrained(rng))
    )
    bags = extract_passage_bags(
        pa.array([generate_noisy_text(0, 1, 3), "", generate_noisy_text(1, None, 2)])
    )
    labels = np.array([0, 0.5, 1])

    def compute_loss(perturbed_network: AttentionNetwork) -> float:
        scores = perturbed_network.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, weights, gradient in zip(
        AttentionNetwork._fields, network, network.gradient(bags, labels)
    ):
        step = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * step}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4, abs=0
        )


def test_attention_locates_noisy_passage_from_document_labels(spark, model):
    noise_indices = [None, None, None, 0, 1, 2, 3, 4, 5]
    texts = [
        generate_noisy_text(1000 + n, noise_index)
        for n, noise_index in enumerate(noise_indices)
    ]
    rows = collect_by_id(
        score_documents(make_documents_from_texts(spark, texts), model)
    )
    for doc_id, noise_index in enumerate(noise_indices):
        assert rows[doc_id].predicted == (noise_index is None)
        assert sum(rows[doc_id].attention) == pytest.approx(1)
        assert noise_index is None or np.argmax(rows[doc_id].attention) == noise_index


def test_scores_long_text_without_truncation(spark, model):
    (row,) = score_documents(
        make_documents_from_texts(spark, [generate_noisy_text(0, -1, 6000)]), model
    ).collect()
    assert (len(row.attention), np.argmax(row.attention)) == (6000, 5999)


def test_handles_edge_case_rows_extra_columns_and_empty_input(spark, model):
    clean_text = generate_noisy_text(2000, None)
    noisy_text = generate_noisy_text(2000, 3)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, clean_text),
        (20, clean_text),
        (20, clean_text),
        (21, noisy_text),
    ]
    documents = support.with_conflicting_columns(make_documents_from_rows(spark, rows))
    scored_df = score_documents(documents, model)
    support.assert_columns_preserved(scored_df, "score", "predicted")
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len(dict(scores))
    assert all(0 <= score <= 1 for _, score in scores)
    filtered_df = drop_rejected(documents, model)
    support.assert_columns_preserved(filtered_df)
    assert [
        [row.text for row in filtered_df.collect()].count(text)
        for text in (clean_text, noisy_text)
    ] == [3, 0]
    assert score_documents(make_documents_from_texts(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(None, 0), (0, None), (0, 7), (99, 0)]])
def test_keeps_all_documents_when_no_labels_are_valid(spark, labels):
    documents = support.with_conflicting_columns(
        make_documents_from_texts(spark, EDGE_CASE_TEXTS)
    )
    model = fit_classifier(
        documents, support.with_conflicting_columns(make_labels_df(spark, labels))
    )
    rows = score_documents(documents, model, threshold=0.5).collect()
    assert {(row.score, row.predicted) for row in rows} == {(0.5, 1)}


def test_training_sample_respects_limits_and_averages_labels_of_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(
        quality_classifier, "train", lambda bags, labels, *_: (bags, labels)
    )
    documents = make_documents_from_texts(
        spark, [generate_noisy_text(n, None, 3) for n in range(40)]
    )
    labels = make_labels_df(spark, [(n, 1) for n in range(40)])
    assert len(fit_classifier(documents, labels, FitSettings(max_documents=7))[1]) == 7
    assert (
        len(fit_classifier(documents, labels, FitSettings(max_passages=20))[0].features)
        == 18
    )
    duplicates_df = make_documents_from_rows(spark, [(0, "same"), (1, "same")])
    assert fit_classifier(
        duplicates_df, make_labels_df(spark, [(0, 0), (0, 0), (1, 1)])
    )[1].tolist() == [0.5]


def test_model_round_trips_through_save_and_load(spark, model, tmp_path):
    save_classifier(spark, model, str(tmp_path / "model"))
    assert all(
        map(np.array_equal, load_classifier(spark, str(tmp_path / "model")), model)
    )


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = collect_by_id(quality_scores(spark, medium_dir))
    labels = read_rows(medium_dir, "labels")
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows.values())
    held_out = [label for label in labels if rows[label["doc_id"]].held_out]
    for quality, min_recall in ((0, 0.8), (1, 0.97)):
        predictions = [
            rows[example["doc_id"]].predicted
            for example in held_out
            if example["quality"] == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions) > 0

    for label in held_out:
        label["quality"] = 1 - label["quality"]
    pq.write_table(pa.Table.from_pylist(labels[::-1]), tmp_path / "labels.parquet")
    shutil.copyfile(f"{medium_dir}/documents.parquet", tmp_path / "documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path))) == rows
