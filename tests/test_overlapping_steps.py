"""Steps of different batches overlap, and what needs a failed step does not begin."""

import threading
from datetime import datetime

import pytest

from tributary.plans.warehouse import STEPS, Warehouse
from tributary.sources.feeds import Batch

BATCHES = [Batch(f"b{i}", "incremental", datetime(2020, 1, i), i) for i in (1, 2, 3)]


class Recorded(Warehouse):
    """Its steps do nothing but call ``act``; begun and ended ones are listed."""

    def __init__(self, spark, root, act):
        super().__init__(spark, root, root, BATCHES)
        self.act, self.seen, self.ended = act, [], []

    def run_step(self, b, step):
        name = f"{b.batch_id} {step}"
        self.seen.append(name)
        self.act(name)
        self.ended.append(name)


def test_the_next_batch_is_validated_while_one_is_published(spark, scratch):
    validated, in_time = threading.Event(), []

    def act(name):
        if name == "b2 silver":
            validated.set()
        elif name == "b1 gold":
            in_time.append(validated.wait(20))

    wh = Recorded(spark, scratch, act)
    wh.run()
    assert in_time == [True]
    assert len(wh.seen) == 9
    for step in STEPS:
        assert [n for n in wh.ended if n.endswith(step)] == [f"b{i} {step}" for i in (1, 2, 3)]


def test_nothing_that_needs_a_failed_step_begins(spark, scratch):
    def act(name):
        if name == "b2 silver":
            raise RuntimeError("stopped half-way")

    wh = Recorded(spark, scratch, act)
    with pytest.raises(RuntimeError, match="stopped half-way"):
        wh.run()
    assert not {"b2 gold", "b3 silver", "b3 gold"} & set(wh.seen)
    assert "b1 gold" in wh.ended


def test_facts_are_loaded_while_the_marts_before_are_updated(spark, scratch):
    second_loaded, in_time, updated = threading.Event(), [], []

    class Publishing(Warehouse):
        """Publishes empty batches; the first one's marts wait for the second one's facts."""

        def run_step(self, b, step):
            return self.publish_batch(b, "run")

        def _parallel(self, tasks):
            return []

        def load_facts(self, b):
            if b.seq == 2:
                second_loaded.set()
            return 0

        def update_marts(self, b):
            if b.seq == 1:
                in_time.append(second_loaded.wait(20))
            updated.append(b.seq)

    Publishing(spark, scratch, scratch, BATCHES).run(steps=["gold"])
    assert in_time == [True]
    assert updated == [1, 2, 3]
