"""Runs that stop anywhere and are started again end like uninterrupted ones."""

import pytest
from golden import AS_OF, NOW, TABLES
from shop_tables import frame, write_sources

from emporium.jobs import loads
from emporium.jobs.journal import RunJournal
from emporium.streaming import arrivals as A
from test_streams import PART_1, TS, envelope

# Made-up customers and lines that wait to be loaded: one of each is a repeat.
SIGNUPS = [(1, 1, "n1", "s1", "x@example.com", None), (2, 1, "n2", "s2", "a@example.com", None), (3, 2, "n3", "s3", None, None)]
ARRIVALS = [(1, 1, 1, 1, 2), (2, 1, 1, 2, 1), (3, 1, 4, 2, 1), (4, 2, 4, 2, 5)]


class Stopped(Exception):
    pass


class Stopping(RunJournal):
    """Stops the run at a step: before it, or after it but before it is recorded."""

    def __init__(self, spark, folder, at, after):
        super().__init__(spark, folder)
        self.at, self.after, self.seen = at, after, []

    def step(self, name, action):
        self.seen.append(name)
        if name == self.at and not self.after:
            raise Stopped
        return super().step(name, action)

    def record(self, path, result):
        if path.endswith(f"/{self.at}"):
            raise Stopped
        super().record(path, result)


@pytest.fixture(scope="module")
def cycle(spark, tmp_path_factory):
    changes = str(tmp_path_factory.mktemp("log") / "changes")
    frame(spark, "order_changes", PART_1 + [("pg.shop.orders", 2, 0, '{"id":9}', envelope("c", 9, 70), TS)]).write.parquet(changes)

    def run(journal, base, stored):
        done = loads.load_and_refresh_marts(
            journal, stored, frame(spark, "user_signups", SIGNUPS), changes, frame(spark, "line_arrivals", ARRIVALS),
            f"{base}/marts", AS_OF, NOW, database="cycle_" + base.rsplit("/", 1)[-1].replace("-", "_"))
        tables = [sorted(map(repr, spark.read.parquet(stored[name]).collect())) for name in ("shop_users", "order_lines")]
        return sorted(map(tuple, done.collect())), tables

    def start(at=None, after=False):
        base = str(tmp_path_factory.mktemp("cycle"))
        write_sources(spark, base, TABLES)
        stored = {name: f"{base}/{name}.parquet" for name in TABLES}
        journal = Stopping(spark, f"{base}/run", at, after)
        if at:
            with pytest.raises(Stopped):
                run(journal, base, stored)
            journal = RunJournal(spark, f"{base}/run")
        return run(journal, base, stored), journal

    return start


def test_cycle_resumes_after_a_stop_at_any_step(cycle):
    expected, journal = cycle()
    counts = {name: n for name, n, _ in expected[0]}
    assert counts["shop_users"] == len(TABLES["shop_users"]) + 2
    assert counts["shop_orders"] == len(TABLES["shop_orders"]) + 1
    assert counts["order_lines"] == len(TABLES["order_lines"]) + 2
    assert len({total for name, _, total in expected[0] if name in loads.REVENUE_COLUMNS}) == 1
    for step in journal.seen:
        assert cycle(step, after=True)[0] == expected, step
    assert cycle("append_order_lines", after=False)[0] == expected


def test_half_staged_signups_are_staged_again(spark, scratch):
    users = f"{scratch}/users"
    frame(spark, "shop_users", [(7, "a", "b", "a@example.com", None)]).write.parquet(users)
    A.build_email_index(spark.read.parquet(users), f"{scratch}/index")
    # The first of two rows was written when the load stopped, so the folder has no mark of success.
    frame(spark, "shop_users", [(8, "n1", "s1", "x@example.com", None)]).selectExpr("*", "1L AS arrival_seq").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/added/epoch=0")
    A.load_signups_epoch(frame(spark, "user_signups", SIGNUPS), 0, users, f"{scratch}/added", f"{scratch}/index")
    assert sorted((r.id, r.name) for r in spark.read.parquet(users).collect()) == [(7, "a"), (8, "n1"), (9, "n3")]
