from clickrank.models.families import _members, _pool_sizes
from clickrank.plans import table_models
from clickrank.plans.display_features import TRANSFORM_TEXT, transform_dense
from clickrank.sources.delimited import read_examples
from clickrank.specs import Numeric


def test_malformed_lines_are_set_aside_whatever_is_read(spark, tmp_path):
    # made-up lines: good ones, one with a letter for a number, one too short and one too long
    (tmp_path / "log.csv").write_text('id,n,name\n18446744073709551615,1,"a,b"\n2,x,b\n3\n4,4,d,e\n5,,\n')
    good, bad = read_examples(spark, str(tmp_path / "log.csv"), "id string, n int, name string")
    assert good.count() == 2 and [r["id"] for r in good.select("id").collect()] == ["18446744073709551615", "5"]
    assert good.first()["name"] == "a,b"
    assert bad.count() == 3 and {r["line"] for r in bad.collect()} == {"2,x,b", "3", "4,4,d,e"}


def test_transforms_keep_nulls(spark):
    rows = spark.createDataFrame([(None,), (-3.0,), (0.0,)], "i1 double")
    assert [r["i1"] for r in transform_dense(rows, [Numeric("i1", transform=TRANSFORM_TEXT)]).collect()] == [None, 0.0, 0.0]


def test_rating_split_ignores_ratings_and_keeps_ids(spark, tmp_path):
    rows = [(u, m, r, 1000 + u, "Drama", "F", 25, 3, "00001") for u in range(900, 960) for m in (71, 72) for r in (1, 5)]
    columns = "user_id long, movie_id long, rating int, timestamp long, genres string, gender string, age int, occupation int, zip string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "ratings.parquet"))
    encoded = table_models._encode_by_sorted_string(table_models._ratings(spark, str(tmp_path)), table_models.MOVIE_FIELDS)
    train, test = ({(r["raw_user_id"], r["raw_movie_id"]) for r in part.collect()} for part in table_models._rating_split(encoded))
    assert test and not train & test and train | test == {(u, m) for u in range(900, 960) for m in (71, 72)}


def test_pool_sizes_shrink_to_three():
    assert _pool_sizes(26, 2) == [13, 3] and _pool_sizes(2, 2) == [1, 1] and _pool_sizes(30, 3) == [26, 10, 3]


def test_dictionaries_are_fitted_once_for_all_fields(spark):
    rows = spark.createDataFrame([("b", 2), ("a", 10), (None, 1)], "x string, y int")
    encoded = table_models._encode_by_sorted_string(rows, ["x", "y"])
    assert [(r["x"], r["y"]) for r in encoded.collect()] == [(2, 2), (1, 1), (0, 0)]
    assert "_range" not in encoded._jdf.queryExecution().optimizedPlan().toString()


def test_members_of_a_group_of_fields():
    assert _members(["a", "b", "c", "d"], ["b", "c"]) == slice(1, 3) and _members(["a", "b", "c"], ["c", "a"]).tolist() == [2, 0]
