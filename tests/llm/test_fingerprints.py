import pytest
import xxhash
from pyspark.sql import functions as F

from matchframe.llm.fingerprints import (
    hamming_neighbours,
    simhash_similarity,
    simhash_fingerprints,
)
from matchframe.runtime import literal_rows
from tests.llm import brute_force
from tests.llm.support import (
    make_clustered_fingerprints,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows


def weighted_simhash(text, term_words):
    words, votes = [
        word.encode() for word in brute_force.words((text or "").lower())
    ], [0] * 64
    for term in (words[i : i + term_words] for i in range(len(words))):
        term_hash, weight = 42, min(sum(map(len, term)), 32)
        for word in term:
            term_hash = xxhash.xxh64_intdigest(word, term_hash)
        votes = [
            vote + (weight if term_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return sum(1 << bit for bit in range(63) if votes[bit] > 0) - (
        (votes[63] > 0) << 63
    )


@pytest.mark.parametrize("term_words", [1, 2])
def test_fingerprints_match_brute_force(spark, only_native, term_words):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "hash", "fingerprint"
    )
    expected = {
        (doc_id, "hash", weighted_simhash(text, term_words))
        for doc_id, text, *_ in make_edge_case_rows()
    }
    assert_rows(
        simhash_fingerprints(docs, ["doc_id", "hash"], term_words=term_words), expected
    )


def test_similarity_decreases_as_texts_diverge(spark):
    base_words = prose("own", 400).split()
    other_words = prose("other", 400, "de").split()
    texts = [
        " ".join(base_words[:n_shared] + other_words[n_shared:])
        for n_shared in (400, 396, 200, 0)
    ]
    fingerprints = simhash_fingerprints(documents(spark, enumerate(texts))).orderBy(
        "doc_id"
    )
    original = F.lit(fingerprints.first().fingerprint)
    same, near, half, unrelated = (
        row[0]
        for row in fingerprints.select(
            simhash_similarity(F.col("fingerprint"), original)
        ).collect()
    )
    assert same == 1 and near > 0.9 > half > unrelated


@pytest.mark.parametrize(("radius", "max_bucket"), [(3, 1024), (1, 16), (3, 64)])
def test_finds_all_neighbours_regardless_of_bucket_size(
    spark, only_native, radius, max_bucket
):
    points = make_clustered_fingerprints(radius)
    expected = [
        (
            point,
            [
                other
                for other in points
                if 0 < brute_force.distance(point, other) <= radius
            ],
        )
        for point in points
    ]
    fingerprints = literal_rows(spark, zip([*points, *points[:9], None]), "bits long")
    assert_rows(
        hamming_neighbours(fingerprints, radius, max_bucket=max_bucket),
        [row for row in expected if row[1]],
    )


def test_empty_input(spark):
    assert (
        hamming_neighbours(
            simhash_fingerprints(documents(spark, [])).select("fingerprint")
        ).collect()
        == []
    )
