"""Journal lines, the outlook to year end, the check of rule files and reports published to other systems."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from apportion.plans import revenue_reports as V
from apportion.plans import revenue_reports_sql as VS
from apportion.plans.apportionment import apportionment
from apportion.plans.rule_files import rule_file_issues
from apportion.sources.connections import JdbcConnection

from .helpers import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_journal_adds_up_to_the_cent(spark, folder):
    base = data_dir(folder)
    journal = V.revenue_journal(spark, base)
    assert_same_rows(journal.drop("amount"), duck(base), VS.REVENUE_SHARES_SQL)
    sums, totals = defaultdict(Decimal), defaultdict(Decimal)
    for r in journal.collect():
        assert abs(float(r.amount) - r.share) < 0.01 and (r.spent or not r.amount)
        sums[r.project, r.rule] += r.amount
    for r in apportionment(spark, base).where("apportioned_month is not null").collect():
        totals[r.project, r.rule] += Decimal(r.apportioned_month)
    assert all(total == totals[key].quantize(Decimal("0.01"), ROUND_HALF_UP) for key, total in sums.items())
    assert folder != "sf0.01" or any(sums.values())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_outlook_matches_sql(spark, folder):
    base = data_dir(folder)
    assert assert_same_rows(V.year_end_outlook(spark, base), duck(base), VS.YEAR_END_OUTLOOK_SQL)
    assert {r.pace for r in V.year_end_outlook(spark, base, month=12).collect()} <= {1.0, None}


def test_lines_without_two_cells_are_reported(spark, tmp_path):
    file = tmp_path / "rules.csv"
    file.write_text('project,rule\nNowhere,100% CSN\n"Two\nlines, ""quoted""",CCTF\nalone\na,b,c\n ,\nNowhere,100% CSN\nNowhere,Made up\n', encoding="utf-8")
    found = {(r.project, r.issue, r.lines) for r in rule_file_issues(spark, data_dir("sf0.001"), str(file)).where("issue <> 'missing'").collect()}
    odd = 'Two\nlines, "quoted"'
    assert found == {
        ("Nowhere", "repeated", 3), ("Nowhere", "conflicting", 3), ("Nowhere", "unknown_rule", 3), ("Nowhere", "not_budgeted", 3),
        (odd, "not_budgeted", 1), ("alone", "not_two_cells", 1), ("a,b,c", "not_two_cells", 1), (" ", "unknown_rule", 1), (" ", "not_budgeted", 1)}


class Recorded(JdbcConnection):
    """Stands in for a database: notes what would be written and run."""

    def _writer(self, df, table):
        log = self.properties["log"]

        class Writer:
            def mode(self, mode):
                log.append((table, mode, df.columns, df.count()))
                return self

            def save(self):
                pass

        return Writer()

    def _columns(self, spark, table):
        return self.properties["columns"]

    def _execute(self, spark, statements):
        self.properties["log"].append(statements)


@pytest.mark.parametrize("columns, mode", [(["a", "b"], "append"), (["a"], "overwrite"), ([], "overwrite")])
def test_database_table_is_replaced_in_one_transaction(spark, columns, mode):
    log = []
    Recorded("jdbc:none", {"log": log, "columns": columns}).replace_table(spark.createDataFrame([(1, "x"), (2, None)], "a int, b string"), "t")
    assert log == [
        ("t_new", "overwrite", ["a", "b", "row_number"], 2), ("t", mode, ["a", "b"], 0),
        ["DELETE FROM t", 'INSERT INTO t ("a", "b") SELECT "a", "b" FROM (SELECT DISTINCT "row_number", "a", "b" FROM t_new) written'],
        ["DROP TABLE t_new"]]
