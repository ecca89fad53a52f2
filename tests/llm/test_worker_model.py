"""What worker processes keep in memory from one operator to the next."""

from __future__ import annotations

import weakref

from starloom.llm.common import worker_model


def test_a_worker_frees_a_model_before_it_builds_the_next():
    class Model:
        pass

    first = weakref.ref(worker_model(Model))
    assert first() is worker_model(Model)
    assert worker_model(lambda: first() is None)
