"""Training samples keep rare labels."""

from __future__ import annotations

from wirestream.llm import language
from wirestream.llm.storage import Workspace
from wirestream.llm.words import bounded_sample_per_label


def test_rare_labels_stay_in_the_sample(spark):
    rows = spark.range(20_000).selectExpr("id", "case when id < 3 then 'rare' when id < 9 then null else 'common' end as label")
    got = {r["label"]: r["count"] for r in bounded_sample_per_label(rows, "id", "label", 400, Workspace(spark, "sample")).groupBy("label").count().collect()}
    assert got["rare"] == 3 and 140 < got["common"] < 260 and len(got) == 2
    assert bounded_sample_per_label(rows.limit(0), "id", "label", 400, Workspace(spark, "sample")).count() == 0


def test_a_language_with_few_rows_is_predicted(spark):
    # Invented words of two invented languages.
    rows = spark.range(5_000).selectExpr("id as doc_id", "if(id < 2, 'zorvik plenta grumsh', 'amelo dirano sutela') as text", "if(id < 2, 'zz', 'aa') as lang")
    model = language.train(rows, Workspace(spark, "language"), max_documents=50)
    asked = spark.createDataFrame([("grumsh zorvik",), ("dirano",)], "text string")
    assert [r.lang_pred for r in language.identify(asked, model).orderBy("text").collect()] == ["aa", "zz"]
