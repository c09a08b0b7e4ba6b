import pytest
from shoplens.operators.indexing import with_row_position
from shoplens.session import checkpoint_root
from shoplens.sources import read_csv_table
from shoplens.sources.tables import SchemaMismatch


def test_csv_texts_with_line_breaks_header_check_and_index_column(spark, tmp_path):
    (tmp_path / "a.csv").write_text('product_category_name,product_category_name_english\n"a ""b""\nc",x\n')
    assert read_csv_table(spark, str(tmp_path / "a.csv"), "category_names").collect() == [('a "b"\nc', "x")]
    (tmp_path / "b.csv").write_text("product_category_name_english,product_category_name\nx,y\n")
    assert read_csv_table(spark, str(tmp_path / "b.csv"), "category_names").collect() == [("y", "x")]
    for i, header in enumerate(("product_category_name", "product_category_name,other", "product_category_name,product_category_name")):
        (tmp_path / f"wrong{i}.csv").write_text(f"{header}\nx,y\n")
        with pytest.raises(SchemaMismatch):
            read_csv_table(spark, str(tmp_path / f"wrong{i}.csv"), "category_names")
    (tmp_path / "c.csv").write_text(",product_category_name,product_category_name_english\n0,x,y\n")
    assert read_csv_table(spark, str(tmp_path / "c.csv"), "category_names", index_column=True).collect() == [("x", "y")]


def test_positions_have_no_gaps_with_another_column(spark):
    df = spark.range(1_200_000).selectExpr("xxhash64(id) AS k", "id AS other")
    row = with_row_position(df, ["k"], "pos").selectExpr("min(pos)", "max(pos)", "count(distinct pos)").first()
    assert tuple(row) == (0, 1_199_999, 1_200_000)


def test_a_cluster_without_shared_folder_is_an_error():
    class Context:
        master = "spark://somewhere:7077"

        def getCheckpointDir(self):
            return None

        def getConf(self):
            return {}

    class Session:
        sparkContext, conf = Context(), {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(Session())
