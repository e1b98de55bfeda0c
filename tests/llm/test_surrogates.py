"""Tests for replacing PII with surrogates. All names, addresses and numbers here are synthetic."""

import re
from ipaddress import IPv6Address

import pytest

from gapwright.llm.entities import GIVEN_NAMES, Mention, find_mentions
from gapwright.llm.queries import pseudonymised_texts
from gapwright.llm.surrogates import replace_personal_data
from tests.llm.made_up import make_documents_df, documents, generate_text

VALUES = {
    "Jo.Bloggs7@mail.example.org": "email",
    "+1 (415) 555-0134": "phone",
    "+44 20 7946 0958": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "203.0.113.7": "ip",
    "078-05-1120": "ssn",
    "GB82 WEST 1234 5698 7654 32": "iban",
}


def surrogates(spark, texts, key=b"test"):
    replaced_df = replace_personal_data(documents(spark, texts), key, spans="spans")
    rows = replaced_df.orderBy("doc_id").collect()
    return [[row.text[span.start : span.end] for span in row.spans] for row in rows]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub("[0-9]", "0", text)))


@pytest.mark.parametrize("value", VALUES)
def test_detects_full_pii_value(value):
    assert find_mentions(f"é, {value}. Next") == [Mention(VALUES[value], 3, value)]


def test_ignores_non_pii_numbers_and_words():
    text = "Version 1.2.3.4.5 of 2024-01-15 costs 1234567890123, said Mary. Then 999.1.1.1 @home"
    assert find_mentions(text + " GB00 WEST 1234 5698 7654 32 token: forgotten") == []


def test_surrogates_preserve_format_check_digits_and_coreference(spark):
    reformatted_text = "JO.BLOGGS7@MAIL.EXAMPLE.ORG or 415.555.0134, 4111111111111111"
    first, second = surrogates(spark, [" and ".join(VALUES), reformatted_text])
    assert list(map(shape, first)) == list(map(shape, VALUES))
    assert not set(first) & set(VALUES)
    assert [mention.kind for mention in find_mentions(" and ".join(first))] == list(
        VALUES.values()
    )
    assert second[0] == first[0].upper()
    assert re.sub(r"\D", "", second[1]) == re.sub(r"\D", "", first[1])[1:]
    assert second[2] == first[3].replace(" ", "")
    assert not set(surrogates(spark, [reformatted_text], key=b"other")[0]) & set(second)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    text = "Mary Quill met Dr. Okafor. Quill's friend Ольга Иванова and Νικόλαος Παππάς told MARY."
    (replacements,) = surrogates(spark, [text])
    mary, quill, okafor, quill_repeat, olga, ivanova, nikolaos, pappas, mary_upper = (
        replacements
    )
    assert (
        mary in GIVEN_NAMES["Latin, female"].split()
        and mary_upper == mary.upper() != "MARY"
    )
    assert olga in GIVEN_NAMES["Cyrillic, female"].split()
    assert nikolaos in GIVEN_NAMES["Greek, male"].split()
    assert quill_repeat == quill != "Quill" and shape(okafor) == "Aaaaaa"
    assert re.fullmatch("[А-Я][а-я]{3}ова", ivanova) and re.fullmatch(
        "[Α-Ω][α-ω]{5}", pappas
    )


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        ("Ask Dr. Ngozi Okafor today", "Ngozi Okafor"),
        ("John Fitzwilliam Quill I think. Quill left", "John Fitzwilliam Quill Quill"),
        ("Hans van der Mark and Carmen de la Vega", "Hans Mark Carmen Vega"),
        ("Mary Quill Dr. Okafor", "Mary Quill Okafor"),
        ("Pierre de la ville", ""),
        ("My name is Ngozi Okafor, or just Ngozi", "Ngozi Okafor Ngozi"),
        ("Hallo, ich heiße Wiebke. But my name is not known", "Wiebke"),
    ],
)
def test_detects_all_name_parts(text, parts):
    assert [mention.written for mention in find_mentions(text)] == parts.split()


def test_ipv6_and_mac_surrogates_preserve_format_and_coreference(spark):
    assert (
        find_mentions("At 12:30:45, std::ab::cd drew 10-11-12-13-14-15 and 1:2:3:4:5")
        == []
    )
    originals = ["2001:db8::8a2e:7", "2001:0DB8:0000:0000:0000:0000:8A2E:0007"]
    originals += ["aa:bb:cc:dd:ee:ff", "AA-BB-CC-DD-EE-FF", "Frau von Quill"]
    (short_ipv6,), (full_ipv6,), (mac,), (dashed_mac,), (surname,) = surrogates(
        spark, originals
    )
    assert (
        re.fullmatch("[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]{4}:[0-9a-f]", short_ipv6)
        and short_ipv6 != originals[0]
    )
    assert full_ipv6 == IPv6Address(short_ipv6).exploded.upper()
    assert re.fullmatch("([0-9a-f]{2}:){5}[0-9a-f]{2}", mac) and mac != originals[2]
    assert dashed_mac == mac.replace(":", "-").upper() and surname != "Quill"


def test_street_address_surrogates_preserve_format_and_coreference(spark):
    assert (
        find_mentions("The 12 Angry Students met on Wall Street at 9 Street lamps")
        == []
    )
    originals = ["At 221B Old Quill Street, Ara", "221b Old Quill St.", "7 Quill Road"]
    (address,), (address_variant,), (other_address,) = surrogates(spark, originals)
    assert shape(address) == "000A Aaa Aaaaa" and address != "221B Old Quill"
    assert address_variant.lower() == address.lower() and re.fullmatch(
        "[1-9] [A-Z][a-z]{4}", other_address
    )


def test_surrogates_are_unique_and_exclude_originals_in_small_value_spaces(spark):
    values = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 8)
    ]
    values += [f"{a}@{b}.org" for a in "aeiou" for b in "aeiou"]
    *individual, combined = surrogates(spark, [*values, ", ".join(values)])
    assert [surrogate for (surrogate,) in individual] == combined
    assert len(set(combined) - set(values)) == len(values)


def test_preserves_edge_case_rows_and_other_columns(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, long_text, "a"),
        *2 * [(3, f"{long_text} x@y.org", None)],
    ]
    docs_df = make_documents_df(spark, rows)
    replaced_df = replace_personal_data(docs_df, b"test")
    results = replaced_df.orderBy("doc_id").collect()
    assert replaced_df.dtypes == docs_df.dtypes
    assert [(row.text, row.attempts) for row in results[:3]] == [
        (r[1], "theirs") for r in rows[:3]
    ]
    assert (
        results[3] == results[4]
        and results[3].text[:-7] == long_text + " "
        and results[3].text != rows[3][1]
    )
    assert replace_personal_data(documents(spark, []), b"test").count() == 0


def test_replaces_only_pii_in_sample_corpus(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    original_texts = dict(docs_df.select("doc_id", "text").collect())
    pii_pattern = re.compile(
        r'\w+@[\w.]+|\d{16}|\d+(?:\.\d+){3}|\(\d{3}\) \d{3}-\d{4}|\w{40}(?=")'
    )
    for row in pseudonymised_texts(spark, sample_dir).collect():
        pii_values = pii_pattern.findall(original_texts[row.doc_id])
        assert not any(value in row.text for value in pii_values)
        assert pii_values or row.text == original_texts[row.doc_id]
