from itertools import product

from parcelworth.operators.spelling import find_one_edit_pairs
from parcelworth.sources.tables import create_small_dataframe
from tests.support.rows import assert_same_rows

LETTERS = "añ🏠"


def single_edit_variants(text: str) -> set[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        head + letter + rest
        for head, tail in splits
        for letter in ["", *LETTERS]
        for rest in (tail, tail[1:])
    }


def test_finds_exactly_the_pairs_within_edit_distance_one(spark):
    texts = [
        "".join(letters)
        for length in range(5)
        for letters in product(LETTERS, repeat=length)
    ]
    rows = [("north", text) for text in texts]
    schema = "county string, street string"
    observed_df = create_small_dataframe(
        spark, [*rows, *rows, ("south", "a"), ("north", None), (None, "a")], schema
    )
    reference_df = create_small_dataframe(spark, [*rows, (None, "a")], schema)
    expected = [
        ("north", text, variant, int(text != variant))
        for text in texts
        for variant in single_edit_variants(text) & set(texts)
    ]
    assert_same_rows(
        find_one_edit_pairs(observed_df, reference_df, "county", "street"), expected
    )


def test_long_strings_are_compared_in_full(spark):
    prefix = "long road " * 200
    schema = "county string, street string"
    observed_df = create_small_dataframe(spark, [("north", prefix + "ab")], schema)
    reference_df = create_small_dataframe(
        spark, [("north", prefix + "ax"), ("north", prefix + "ba")], schema
    )
    pairs = find_one_edit_pairs(observed_df, reference_df, "county", "street")
    assert [pair.known_text for pair in pairs.collect()] == [prefix + "ax"]
