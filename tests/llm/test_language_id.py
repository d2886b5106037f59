import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapflow.errors import TableTooLargeError
from lapflow.llm import queries
from lapflow.llm.language_id import Evidence, identify_languages, filter_by_language
from lapflow.llm.language_model import LanguageModel
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    sort_rows,
    read,
    collect_sorted_rows,
    table,
)

# Two synthetic languages in which the shared word "radio" is equally frequent.
NORTH = "skarn vestr holmg radio"
SOUTH = "pueli amoza cielu radio"
EITHER = "radio"


@pytest.fixture(scope="module")
def toy_model(spark):
    return LanguageModel.fit(
        make_documents_df(
            spark, [(1, NORTH, "no"), (2, SOUTH, "so"), (3, "unlabelled", None)]
        )
    )


def test_language_id_query_classifies_documents_and_pages(spark, folder):
    expected = {(doc["doc_id"], None): doc["lang"] for doc in read(folder, "documents")}
    expected |= {
        (None, page["page_id"]): re.search('lang="(..)', page["html"])[1]
        for page in read(folder, "pages")
    }
    result = collect_sorted_rows(
        queries.language_id(spark, folder), "doc_id", "page_id", "language", "accepted"
    )
    assert [row[:2] for row in result] == sort_rows(expected)
    assert sum(row[2:] == (expected[row[:2]], True) for row in result) >= 0.99 * len(
        expected
    )


def test_model_fitted_on_small_sample_classifies_held_out_documents(spark, folder):
    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    model = LanguageModel.fit(docs_df.filter("doc_id % 2 = 0"), docs_per_language=15)
    held_out_df = docs_df.filter("doc_id % 2 = 1").withColumnRenamed("lang", "truth")
    result = identify_languages(held_out_df, model, Evidence.of_documents())
    assert (
        result.agg(F.avg(F.expr("int(accepted AND language = truth)"))).first()[0]
        >= 0.98
    )


def test_url_and_declared_language_only_resolve_ambiguous_text(spark, toy_model):
    crawl = [(f"http://site{i}.north/", f"<html lang=no>{NORTH}") for i in range(60)]
    crawl += [(f"http://site{i}.south/", f"<html lang=so>{SOUTH}") for i in range(60)]
    crawl += [(f"http://{i % 2}.expats.north/", SOUTH) for i in range(20)] + [
        ("http://home.expats.north", NORTH)
    ] * 12
    cases = {
        "suffix north": ("https://new.north/", EITHER, "no"),
        "suffix south": ("https://user@NEW.South:80/", EITHER, "so"),
        "domain over suffix": ("http://new.expats.north/", EITHER, "so"),
        "host over domain": ("http://home.expats.north/a", EITHER, "no"),
        "declared north": (None, f"<HTML class='x' LANG='no-NO'>{EITHER}", "no"),
        "declared south": (
            None,
            f"<meta http-equiv='Content-Language' content='so'>{EITHER}",
            "so",
        ),
        "text over all": (
            "http://site1.south/",
            f"<html lang=so><script>{SOUTH * 9}</script>{NORTH}",
            "no",
        ),
        "no text": ("http://site1.south/", "<html lang=so> 42 ", "und"),
    }
    rows = [(i, *page[:2]) for i, page in enumerate([*cases.values(), *crawl])]
    result = identify_languages(
        spark.createDataFrame(table("pages", rows)), toy_model, Evidence.of_pages()
    )
    predictions = [
        language for _, language in collect_sorted_rows(result, "page_id", "language")
    ]
    assert dict(zip(cases, predictions)) == {
        name: case[2] for name, case in cases.items()
    }


def test_language_declared_by_every_page_has_little_weight(spark, toy_model):
    rows = [
        (i, None, f"<html lang=no>{text}")
        for i, text in enumerate([EITHER, *[NORTH, SOUTH] * 200])
    ]
    result = identify_languages(
        spark.createDataFrame(table("pages", rows)), toy_model, Evidence.of_pages()
    )
    ambiguous_page = result.filter("page_id = 0").first()
    assert (
        ambiguous_page.confidence == pytest.approx(0.5, abs=0.03)
        and not ambiguous_page.accepted
    )


def test_reloaded_model_matches_original_and_classifies_unlabelled_documents(
    spark, toy_model, tmp_path
):
    toy_model.save(spark, str(tmp_path))
    loaded = LanguageModel.load(spark, str(tmp_path))
    assert (
        loaded.languages == toy_model.languages
        and (loaded.weights == toy_model.weights).all()
    )
    assert collect_sorted_rows(
        filter_by_language(
            make_documents_df(spark, [(1, NORTH), (2, SOUTH)]), loaded, ["so"]
        ),
        "doc_id",
    ) == [(2,)]


def test_filter_keeps_only_documents_in_known_languages(spark, toy_model):
    valid_rows = [
        (100, NORTH.upper()),
        (100, NORTH.upper()),
        (None, SOUTH),
        (101, f"{SOUTH} " * 50_000),
    ]
    docs_df = make_documents_df(spark, valid_rows + edge_case_documents())
    assert collect_sorted_rows(
        filter_by_language(docs_df, toy_model), "doc_id", "text"
    ) == sort_rows(valid_rows)
    assert collect_sorted_rows(
        filter_by_language(docs_df, toy_model, ["no"]), "doc_id"
    ) == [(100,), (100,)]


def reference_hash_buckets(text: str) -> list[int]:
    data = f" {' '.join(re.findall('[a-z]+', text.lower()))} ".encode()
    return [
        int.from_bytes(data[offset : offset + 4], "little") * 0x9E3779B1 % 2**32 >> 14
        for offset in range(len(data) - 3)
    ]


def reference_likelihoods(text: str) -> np.ndarray:
    """Return likelihood ratios against random text for the unknown language and the two toy languages."""
    bucket_counts = [
        Counter(reference_hash_buckets(training_text))
        for training_text in (NORTH, SOUTH)
    ]
    ratios = [
        np.prod(
            [
                0.99 * 2**18 * counts[bucket] / counts.total() + 0.01
                for bucket in reference_hash_buckets(text)
            ]
        )
        for counts in bucket_counts
    ]
    return np.array([1, *ratios]) ** 0.25


def test_confidence_matches_reference_posterior(spark, toy_model):
    rng = np.random.default_rng(0)
    languages = ["und", "no", "so"]
    hosts = rng.choice(
        ["a.x.north", "b.x.north", "c.y.north", "d.z.south", ""], 80
    ).tolist()
    tags = rng.choice(["no", "so", "fi", ""], 80).tolist()
    texts = rng.choice(
        [NORTH, SOUTH, EITHER, EITHER, "skarn cielu", "qq ra"], 80
    ).tolist()

    def normalise(weights):
        return weights / weights.sum(axis=0)

    text_probs = np.array([normalise(reference_likelihoods(text)) for text in texts])
    declared = np.array([{"no": 1, "so": 2, "fi": 0, "": -1}[tag] for tag in tags])
    tag_likelihoods = normalise(
        np.array([text_probs[declared == n].sum(axis=0) for n in range(3)])
        + 10 * (0.9 * np.eye(3) + 0.1 / 3)
    )
    expected = []
    for page_id, host in enumerate(hosts):
        prior = normalise(text_probs.sum(axis=0) + 1)
        for n_labels in (1, 2, 3) if host else ():
            same_suffix = [
                i != page_id and h.split(".")[-n_labels:] == host.split(".")[-n_labels:]
                for i, h in enumerate(hosts)
            ]
            prior = normalise(text_probs[same_suffix].sum(axis=0) + 10 * prior)
        posterior = normalise(
            text_probs[page_id]
            * prior
            * (tag_likelihoods[declared[page_id]] if tags[page_id] else 1)
        )
        expected.append(
            (
                page_id,
                languages[posterior.argmax()],
                pytest.approx(posterior.max(), abs=1e-5),
            )
        )

    rows = [
        (i, host and f"http://{host}/", f"<html lang='{tag}'>{text}")
        for i, (host, tag, text) in enumerate(zip(hosts, tags, texts))
    ]
    result = identify_languages(
        spark.createDataFrame(table("pages", rows)), toy_model, Evidence.of_pages()
    )
    assert collect_sorted_rows(result, "page_id", "language", "confidence") == expected


def test_ties_resolve_to_first_language_and_exceeding_max_languages_raises(spark):
    same_text_df = make_documents_df(spark, [(1, NORTH, "b"), (2, NORTH, "a")])
    result = identify_languages(
        same_text_df, LanguageModel.fit(same_text_df), Evidence.of_documents()
    )
    assert (
        collect_sorted_rows(result, "language", "confidence", "accepted")
        == [("a", pytest.approx(0.5), False)] * 2
    )
    with pytest.raises(TableTooLargeError, match="languages"):
        LanguageModel.fit(same_text_df, max_languages=1)
