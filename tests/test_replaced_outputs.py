"""Outputs that are replaced: extracts per rule, finished months computed anew, exports after a failed write."""

import os

import pytest
from pyspark.sql import functions as F

from apportion.operators.cube import rename_cube_headers
from apportion.plans import cube_reports
from apportion.sinks.tables import write_report_csv

from .helpers import data_dir


def folders(path):
    return sorted(f for f in os.listdir(path) if "=" in f)


def test_a_failed_write_leaves_the_old_export(spark, tmp_path):
    path = str(tmp_path / "report")
    read = lambda where: sorted(r[0] for r in spark.read.csv(where, header=True).collect())
    write_report_csv(spark.createDataFrame([("old",)], "v string"), path)
    broken = spark.range(9).select(F.when(F.col("id") < 8, "new").otherwise(F.raise_error(F.lit("lost"))).alias("v"))
    with pytest.raises(Exception, match="lost"):
        write_report_csv(broken, path)
    assert read(path) == ["old"]
    write_report_csv(spark.createDataFrame([("new",)], "v string"), path + "/")
    write_report_csv(spark.createDataFrame([("newer",)], "v string"), path)
    assert (read(path), read(f"{path}.replaced-1"), read(f"{path}.replaced-2")) == (["newer"], ["old"], ["new"])


def test_shares_do_not_shuffle_the_fact_lines(spark):
    plan = cube_reports.month_nonzero_share(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_headers_of_the_cube_get_plain_names(spark):
    headers = {
        "[PPA].[PPA com Fotografia].[Descrição de PPA com Fotografia].[MEMBER_CAPTION]": "snapshot",
        "[Iniciativa].[Iniciativas].[Iniciativa].[MEMBER_CAPTION]": "project",
        "[Ação].[Ação].[Nome de Ação].[MEMBER_CAPTION]": "action",
        "[Natureza Orçamentária].[Código Estruturado 4 nível].[Código Estruturado 4 nível].[MEMBER_CAPTION]": "nature_code",
        "[Natureza Orçamentária].[Descrição de Natureza 4 nível].[Descrição de Natureza 4 nível].[MEMBER_CAPTION]": "nature",
        "[Measures].[ReceitaAjustado]": "revenue_budget",
        "[Measures].[DespesaAjustado]": "expense_budget",
        "[Measures].[Executado_Receita_ano]": "revenue_actual",
    }
    row = spark.createDataFrame([tuple(range(9))], " int, ".join(f"`{h}`" for h in [*headers, "other"]) + " int")
    renamed = rename_cube_headers(row)
    assert renamed.columns == [*headers.values(), "other"] and tuple(renamed.first()) == tuple(range(9))
