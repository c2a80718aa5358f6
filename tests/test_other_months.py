"""The monthly report and its base for other months than the default, against the SQL
statement of the same month: January holds two captions (01/Jan and 15/Jan) that add up,
December runs the year to date over every month."""

import pytest

from apportion.plans import apportionment as A
from apportion.plans.apportionment_sql import month_ctes

from .helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("month", [1, 2, 12])
def test_report_month(spark, folder, month):
    base = data_dir(folder)
    con = duck(base)
    assert_same_rows(A.monthly_report(spark, base, month=month), con, month_ctes(month) + "SELECT * FROM report")
    assert_same_rows(A.apportionment_base(spark, base, month=month), con, month_ctes(month) + "SELECT * FROM base")
