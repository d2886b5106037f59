"""Tests for PII detection and redaction. All addresses, card numbers, phone numbers and names are synthetic."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from math import log

import pytest
import regex

from lapflow.llm import personal_data, queries
from lapflow.llm.personal_data import DisclosureConfig, sanitise
from lapflow.runtime import spool
from tests.llm.building import (
    edge_case_documents,
    make_documents_df,
    sort_rows,
    random_text,
    read,
    collect_sorted_rows,
    write,
)


def digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def is_card(value: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(digits(value))]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
ENTITY_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool, str.lower),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda ip: max(map(float, ip.split("."))) <= 255,
        str,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card, digits),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda phone: 10 <= len(digits(phone)) <= 15,
        digits,
    ),
}


def find_entities(text: str) -> list[tuple]:
    entities = [
        (match.start(), priority, match.end(), kind, normalise(match[0]))
        for priority, (kind, (pattern, is_valid, normalise)) in enumerate(
            ENTITY_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(entities)


def brute_force_spans(
    texts: list[str], min_texts: int = 1
) -> dict[str, list[tuple[int, int]]]:
    """Return the spans to redact in each text by checking every co-occurring entity and term, without pruning."""
    words = {text: list(TERM_PATTERN.finditer(text)) for text in set(texts)}
    terms = {
        text: {word[0].lower() for word in matches} for text, matches in words.items()
    }
    entities = {text: find_entities(text) for text in words}
    doc_freq = Counter(term for text in texts for term in terms[text])
    texts_by_entity = defaultdict(list)
    for text in texts:
        for entity in {span[3:] for span in entities[text]}:
            texts_by_entity[entity].append(text)

    def discloses_entity(term: str, entity: tuple) -> bool:
        cooccurrences = [
            text for text in texts_by_entity[entity] if term in terms[text]
        ]
        prior = len(texts_by_entity[entity]) / len(texts)
        has_min_support = len(set(cooccurrences)) >= min_texts
        return (
            has_min_support
            and prior < 1
            and log(len(cooccurrences) / doc_freq[term] / prior) >= -0.9 * log(prior)
        )

    spans = {}
    for text, entity_spans in entities.items():
        context_words = [
            w
            for w in words[text]
            if not any(s[0] <= w.start() and w.end() <= s[2] for s in entity_spans)
        ]
        term_spans = [
            (w.start(), 4, w.end())
            for w in context_words
            if any(discloses_entity(w[0].lower(), s[3:]) for s in entity_spans)
        ]
        spans[text] = [(span[0], span[2]) for span in sorted(entity_spans + term_spans)]
    return spans


def pii_edge_case_documents() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        *"@@..--+ ()_aé😀\n",
        "1",
        "25",
        "256",
        "0255",
        "x@y.z",
        "1.2.3.4",
        "4111 1111 1111 1111",
        "+1 (555) 01",
    ]
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "+3056 9309 0259 04",
        "😀 9 4111111111111111",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(600)]
    return [*edge_case_documents(), *enumerate(texts, 100)]


@pytest.mark.parametrize("tricky", [False, True])
def test_query_matches_brute_force(spark, folder, tmp_path, tricky):
    folder = write(tmp_path, documents=pii_edge_case_documents()) if tricky else folder
    docs = [(doc["doc_id"], doc["text"] or "") for doc in read(folder, "documents")]
    spans = brute_force_spans([text for _, text in docs])
    expected = []
    for doc_id, text in docs:
        entities = find_entities(text)
        digest = sha256(
            ",".join(
                f"{kind}:{start}:{end}" for start, _, end, kind, _ in entities
            ).encode()
        ).hexdigest()
        counts = [sum(span[3] == kind for span in entities) for kind in ENTITY_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                digest,
                ",".join(f":{start}:{end}" for start, end in spans[text]),
            )
        )
    result = collect_sorted_rows(queries.personal_data(spark, folder))
    assert sort_rows(
        (*row[:6], re.sub("[a-z]", "", row[6])) for row in result
    ) == sort_rows(expected)


@pytest.mark.parametrize("min_texts", [1, 2, 3])
def test_min_texts_thresholds_match_brute_force(spark, no_broadcast, min_texts):
    rng, texts = random.Random(4), []
    for person in rng.choices(range(150), k=400):
        words = [
            f"p{person}@mail.test",
            f"name{person}",
            f"town{person // 2}",
            *random_text(rng.randrange(600), 6).split(),
        ]
        texts.append(" ".join(rng.sample(words, 8)))
    texts += texts[:40]
    expected = brute_force_spans(texts, min_texts)
    config = DisclosureConfig(min_texts=min_texts)
    for row in sanitise(make_documents_df(spark, enumerate(texts)), config).collect():
        assert [(span.start, span.end) for span in row.spans] == expected[row.text]
    assert sum(map(len, expected.values())) > 1.2 * sum(
        len(find_entities(text)) for text in expected
    )


def test_generalises_or_removes_identifying_terms_and_preserves_clean_texts(spark):
    clean_docs = [
        (i, f"write to the harbour office in town at a single {random_text(i, 5)}")
        for i in range(300)
    ]
    pii_docs = [
        (1000, "Write to Zyxwick in Harrowmere: jo@mail.test 😀"),
        (1001, "the town Harrowmere, JO@mail.test or +44 20 7946 0000, zyxwick office"),
        (1002, "a single Quixley at 10.0.0.1"),
        (1003, "a single Quixley at 10.0.0.1"),
        (1004, "Vextley, Plumtide: write to the harbour office at 10.0.0.2 to Vextley"),
    ]
    result = dict(
        collect_sorted_rows(
            sanitise(make_documents_df(spark, clean_docs + pii_docs)),
            "doc_id",
            "sanitised",
        )
    )
    assert [result.pop(doc_id) for doc_id, _ in pii_docs] == [
        "Write to [removed] in har*: [email] 😀",
        "the town har*, [email] or [phone], [removed] office",
        "a single [removed] at [ip]",
        "a single [removed] at [ip]",
        "[removed], [removed]: write to the harbour office at [ip] to [removed]",
    ]
    assert result == dict(clean_docs)
    lenient_df = sanitise(
        make_documents_df(spark, clean_docs + pii_docs), DisclosureConfig(min_texts=2)
    )
    assert (
        lenient_df.filter("doc_id = 1002").first().sanitised
        == "a single Quixley at [ip]"
    )


def test_masks_unique_name_at_any_distance_from_unique_email(spark):
    clean_docs = [(i, f"and so on {random_text(i, 5)}") for i in range(100)]
    templates = {
        1000 + n: "{} " + "and so on " * n + "{} " + "and so on " * n + "{}"
        for n in (0, 2, 500)
    }
    pii_docs = [
        (i, template.format(f"Zyxwick{i}", f"jo{i}@mail.test", f"Quixley{i}"))
        for i, template in templates.items()
    ]
    masked_docs = [
        (i, template.format("[removed]", "[email]", "[removed]"))
        for i, template in templates.items()
    ]
    assert (
        collect_sorted_rows(
            sanitise(make_documents_df(spark, clean_docs + pii_docs)),
            "doc_id",
            "sanitised",
        )
        == clean_docs + masked_docs
    )


def test_handles_long_runs_and_lists_without_truncation(spark):
    listing = " ".join(f"name{i}@host.test word{i}" for i in range(20_000))
    rows = list(
        enumerate(
            [
                "1 " * 300_000,
                "@" + "a" * 300_000,
                "a@b" + ".c" * 100_000,
                listing,
                listing + ".",
            ],
            1,
        )
    )
    result = dict(
        collect_sorted_rows(
            sanitise(make_documents_df(spark, rows)), "doc_id", "sanitised"
        )
    )
    assert [result[1], result[2], result[3]] == [rows[0][1], rows[1][1], "[email]"]
    assert result[4] == " ".join(["[email] [removed]"] * 20_000)


def make_directory_texts(n_people: int) -> list[str]:
    """Return three overlapping contact directories, plus notes that repeat their emails and names, not always paired."""
    lines = [f"p{n}@mail.test name{n} room{n // 2} once{n}" for n in range(n_people)]
    notes = [
        f"ask p{n}@mail.test about name{n + n % 3} and room{n // 2}"
        for n in range(n_people)
    ]
    return [
        " ".join(lines),
        " ".join(lines[::2]),
        " ".join(lines[n_people // 3 :]),
        *notes,
        *notes[::5],
    ]


@pytest.mark.parametrize("min_texts", [1, 3])
def test_directories_with_recurring_emails_scale_linearly_and_match_brute_force(
    spark, monkeypatch, min_texts
):
    def spool_and_count(df):
        spooled_df = spool(df)
        row_counts[-1] += spooled_df.count()
        return spooled_df

    monkeypatch.setattr(personal_data, "spool", spool_and_count)
    row_counts = []
    for texts in (make_directory_texts(120), make_directory_texts(240)):
        row_counts.append(0)
        expected = brute_force_spans(texts, min_texts)
        for row in sanitise(
            make_documents_df(spark, enumerate(texts)),
            DisclosureConfig(min_texts=min_texts),
        ).collect():
            assert [(span.start, span.end) for span in row.spans] == expected[row.text]
    assert row_counts[1] < 2.2 * row_counts[0]
