"""Value-set comparison agrees with Python sets, nulls and exact text included."""

from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.operators import setops

VALUES = st.one_of(st.none(), st.sampled_from(["1", "2", "3", "01", " 2", "4"]))


def frames(spark, actual, expected):
    a = spark.createDataFrame([(g, v) for g, vs in actual.items() for v in vs], "g string, value string")
    e = spark.createDataFrame([(v,) for v in expected], "value string")
    return a, e


@settings(max_examples=8, deadline=None)
@given(
    st.dictionaries(st.sampled_from(["f1", "f2", "f3"]), st.lists(VALUES, max_size=6), max_size=3),
    st.lists(VALUES, max_size=5),
)
def test_per_group_comparison_matches_python_sets(spark, actual, expected):
    a, e = frames(spark, actual, expected)
    exp = set(expected)
    got = {r.g: r for r in setops.compare_sets(a, e, by=["g"]).collect()}
    unexpected = {(r.g, r.value) for r in setops.set_unexpected(a, e, by=["g"]).collect()}
    groups = spark.createDataFrame([(g,) for g in ["f1", "f2", "f3", "empty"]], "g string")
    missing = {(r.g, r.value) for r in setops.set_missing(groups, a, e, by=["g"]).collect()}
    for g, vs in actual.items():
        if not vs:
            continue
        act = set(vs)
        assert got[g].n_unexpected == len(act - exp)
        assert got[g].n_missing == len(exp - act)
        assert got[g].matched == (act == exp)
        assert {v for gg, v in unexpected if gg == g} == act - exp
    for g in ["f1", "f2", "f3", "empty"]:
        act = set(actual.get(g, []))
        assert {v for gg, v in missing if gg == g} == exp - act


@settings(max_examples=8, deadline=None)
@given(st.lists(VALUES, max_size=8), st.lists(VALUES, max_size=5))
def test_pooled_comparison(spark, actual, expected):
    a, e = frames(spark, {"x": actual}, expected)
    r = setops.compare_pooled(a, e).first()
    assert r.n_missing == len(set(expected) - set(actual))
    assert r.n_unexpected == len(set(actual) - set(expected))
    assert r.matched == (set(actual) == set(expected))


def test_text_is_compared_exactly(spark):
    a, e = frames(spark, {"f": ["01", " 2", "1"]}, ["1", "2"])
    r = setops.compare_sets(a, e, by=["g"]).first()
    assert (r.n_unexpected, r.n_missing, r.matched) == (2, 1, False)


def test_both_empty_match(spark):
    a, e = frames(spark, {}, [])
    r = setops.compare_pooled(a, e).first()
    assert (r.matched, r.n_missing, r.n_unexpected) == (True, 0, 0)


def test_text_against_numbers_is_refused(spark):
    import pytest

    a = spark.createDataFrame([("f", "01")], "g string, value string")
    e = spark.createDataFrame([(1,)], "value int")
    with pytest.raises(TypeError):
        setops.compare_sets(a, e, by=["g"])
    with pytest.raises(TypeError):
        setops.compare_pooled(a, e)
