from collections import Counter

import pytest

from grantlake.llm import queries
from grantlake.llm.mixing import DomainClassifier, Memberships, resample
from tests.llm.corpus import edge_case_rows, generate_text
from tests.support import physical_plan, rows

SYLLABLES = {"north": "ka lo mi", "south": "zu pe da"}
MEMBERSHIP_SCHEMA = (
    "doc_id bigint, source string, n_tokens bigint, posterior array<double>"
)


@pytest.fixture(scope="module")
def classifier(documents):
    langs = list(SYLLABLES) * 10
    train_df = documents(
        *(
            (i, generate_text(i, 60, SYLLABLES[lang]), lang)
            for i, lang in enumerate(langs)
        )
    )
    return DomainClassifier.fit(
        train_df, train_df.selectExpr("doc_id", "lang AS label")
    )


def shares(pairs):
    totals = Counter()
    for name, amount in pairs:
        totals[name] += amount
    return {name: amount / totals.total() for name, amount in totals.items()}


def test_posteriors_are_sharp_for_single_domain_texts_and_soft_for_mixed(
    classifier, documents
):
    north, south = (
        generate_text("new", 100, syllables) for syllables in SYLLABLES.values()
    )
    docs = documents((1, north), (2, south), (3, f"{north} {south}"), (4, None))
    actual = rows(classifier.memberships(docs).rows, "doc_id", "n_tokens", "posterior")
    assert [tokens for _, tokens, _ in actual] == [100, 100, 200, 0]
    assert [posterior[0] for *_, posterior in actual] == [
        1,
        0,
        pytest.approx(0.5, abs=0.45),
        0.5,
    ]


def test_sampling_rates_meet_targets_with_soft_membership(frame):
    records = [(i, "ab"[i % 3 > 0], 10 + i, [i / 99, 1 - i / 99]) for i in range(100)]
    fitted = Memberships(["x", "y"], frame(MEMBERSHIP_SCHEMA, *records)).fit_rates(
        {"x": 1, "y": 1}, {"a": 1, None: 1}, size=1.5, max_rate=5
    )
    assert not any(node in physical_plan(fitted) for node in ("Python", "Arrow", "RDD"))
    actual = rows(
        fitted, "source", "n_tokens", "rate", "copies", fitted["posterior"]["x"]
    )
    target_tokens = 1.5 * sum(record[2] for record in records)
    assert all(
        0 <= rate <= 5 and abs(copies - rate) < 1 for _, _, rate, copies, _ in actual
    )
    assert sum(n * rate * x for _, n, rate, _, x in actual) == pytest.approx(
        target_tokens / 2, rel=0.01
    )
    source_a_tokens = sum(n * rate for source, n, rate, *_ in actual if source == "a")
    assert source_a_tokens == pytest.approx(target_tokens / 2, rel=0.01)


def test_infeasible_targets_are_approximated_with_warning(frame, caplog):
    memberships = Memberships(
        ["x", "y"], frame(MEMBERSHIP_SCHEMA, (1, "a", 90, [1, 0]), (2, "a", 10, [0, 1]))
    )
    rates = rows(memberships.fit_rates({"x": 1, "y": 1}, max_rate=2), "doc_id", "rate")
    assert 0.5 < rates[0][1] < 0.9 and rates[1][1] == 2
    assert "misses its targets" in caplog.text
    with pytest.raises(ValueError, match="must be for"):
        memberships.fit_rates({"z": 1})


def test_source_weights_cover_all_sources_with_tokens(frame):
    token_counts = [
        ("a", 60),
        ("a", 40),
        ("b", 16),
        ("c", 9),
        (None, 4),
        ("wordless", 0),
    ]
    df = frame(
        MEMBERSHIP_SCHEMA,
        *((i, source, n, [1.0]) for i, (source, n) in enumerate(token_counts)),
    )
    memberships = Memberships(["x"], df)
    assert dict(rows(memberships.source_weights(0.5))) == {
        "a": 10,
        "b": 4,
        "c": 3,
        None: 2,
    }


@pytest.mark.parametrize("broadcast", ["32m", "-1"])
def test_meets_per_source_targets_with_many_sources(frame, setting, broadcast):
    token_counts = {f"site{i}": 100 + 3 * i for i in range(1500)} | {None: 50, "": 70}
    df = frame(
        MEMBERSHIP_SCHEMA,
        *((i, *item, [1.0]) for i, item in enumerate(token_counts.items())),
    )
    memberships = Memberships(["x"], df)
    with setting("spark.sql.autoBroadcastJoinThreshold", broadcast):
        rates = rows(
            memberships.fit_rates({"x": 1}, memberships.source_weights(0.7)),
            "source",
            "rate",
        )
    scale = sum(token_counts.values()) / sum(n**0.7 for n in token_counts.values())
    assert len(rates) == len(token_counts)
    assert dict(rates) == pytest.approx(
        {source: scale * n**-0.3 for source, n in token_counts.items()}, rel=0.005
    )


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [((50, 50), [1, 1]), ((400, 100), [0.5, 1]), ((10**9, 1), [1, 1])],
)
def test_largest_mix_downsamples_only_as_weights_require(frame, sizes, expected):
    df = frame(MEMBERSHIP_SCHEMA, *((i, str(i), n, [1.0]) for i, n in enumerate(sizes)))
    memberships = Memberships(["x"], df)
    rates = memberships.fit_rates(
        {"x": 1}, memberships.source_weights(0.5), size=None, max_rate=1
    )
    assert [rate for _, rate in rows(rates, "doc_id", "rate")] == pytest.approx(
        expected, abs=0.002
    )


def test_largest_mix_handles_competing_targets(frame):
    df = frame(
        MEMBERSHIP_SCHEMA,
        (1, "a", 100, [1, 0]),
        (2, "b", 100, [0, 1]),
        (3, "a", 50, [0, 1]),
    )
    rates = Memberships(["x", "y"], df).fit_rates(
        {"x": 35, "y": 65}, {"a": 65, "b": 35}, size=None, max_rate=1, tolerance=0.003
    )
    first, second, third = (
        n * rate for _, n, rate in rows(rates, "doc_id", "n_tokens", "rate")
    )
    assert third == 50 and 50 / 0.3 <= first + second + third < 0.9 * 150 / 0.65


def test_query_flattens_true_language_and_source_distributions(spark, data_dir, table):
    mix = queries.source_mix(spark, data_dir).join(
        table("documents").drop("source"), "doc_id"
    )
    for column in ("lang", "source"):
        mix_rows = rows(mix, column, "n_tokens", "rate")
        original = shares((name, tokens) for name, tokens, _ in mix_rows)
        expected = shares(
            (name, share**queries.MIX_EXPONENT) for name, share in original.items()
        )
        actual = shares((name, tokens * rate) for name, tokens, rate in mix_rows)
        assert actual == pytest.approx(expected, rel=0.02)


def test_resample_replicates_edge_case_rows_by_document_copy_count(
    classifier, odd_documents
):
    rates = classifier.memberships(odd_documents).fit_rates({"north": 1}, size=2)
    copies = {row[:2]: row[2] for row in rows(rates, "doc_id", "source", "copies")}
    resampled = resample(odd_documents, rates)
    assert resampled.dtypes == odd_documents.dtypes and copies[8, "b"] == 2
    keys = [(row[0], row[3]) for row in edge_case_rows() if row[0] is not None]
    expected = Counter(key for key in keys for _ in range(copies[key]))
    assert Counter(rows(resampled, "doc_id", "source")) == expected


def test_empty_input_returns_empty_mix(documents):
    memberships = DomainClassifier.fit(documents(), documents()).memberships(
        documents()
    )
    assert memberships.domains == ["unknown"]
    assert memberships.fit_rates({}).isEmpty()
