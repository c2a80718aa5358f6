"""The JDBC connection hands Spark's JDBC source the right options.

No database is started: a stand-in reader records the options it is given.
"""

from apportion.sources.connections import JdbcConnection, run_sql


class _Reader:
    def __init__(self, log):
        self.log = log

    def format(self, name):
        self.log["format"] = name
        return self

    def option(self, key, value):
        self.log[key] = value
        return self

    def load(self):
        return _Frame()


class _Frame:
    schema = "resolved"


class _Session:
    def __init__(self):
        self.log = {}

    @property
    def read(self):
        return _Reader(self.log)


def test_whole_query_goes_to_the_database():
    fake = _Session()
    conn = JdbcConnection("jdbc:postgresql://db.example/finance", {"user": "reader"})  # made-up address
    run_sql(fake, {"finance": conn}, "finance", "SELECT 1")
    assert fake.log["format"] == "jdbc" and fake.log["query"] == "SELECT 1" and fake.log["user"] == "reader"


def test_partitioned_table_read():
    fake = _Session()
    JdbcConnection("jdbc:postgresql://db.example/finance").read_partitioned(fake, "ledger", "entry_id", 1, 1000, 8)
    assert fake.log["dbtable"] == "ledger" and fake.log["partitionColumn"] == "entry_id"
    assert (fake.log["lowerBound"], fake.log["upperBound"], fake.log["numPartitions"]) == (1, 1000, 8)


def test_a_whole_text_is_read_in_parts():
    fake = _Session()
    JdbcConnection("jdbc:postgresql://db.example/finance").run_in_parts(fake, "SELECT d FROM t -- all", "d", "2025-01-01", "2026-01-01", 4)
    assert fake.log["dbtable"] == "(SELECT d FROM t -- all\n) stored" and fake.log["numPartitions"] == 4
