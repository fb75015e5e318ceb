"""Tests of worker-side object caching across tasks."""

import weakref

import pytest

from reelmart.llm.worker_memory import kept_while_used, task_memory


class Vocabulary:
    """Test double with a reference cycle, like a tokenizer with a word cache."""

    def __init__(self, name: str):
        self.name, self.owner = name, self


def test_tasks_in_same_stage_reuse_cached_object():
    load = kept_while_used(Vocabulary)
    with task_memory():
        cached = load("words")
    for _ in range(2):
        with task_memory():
            assert load("words") is cached


def test_task_evicts_unused_cached_object():
    load = kept_while_used(Vocabulary)
    with task_memory():
        cached_ref = weakref.ref(load("words"))
    assert cached_ref() is not None
    with task_memory():
        pass
    assert cached_ref() is None
    with task_memory():
        assert load("words").name == "words"


def test_failed_task_evicts_cached_object_and_propagates_error():
    cached_ref = weakref.ref(kept_while_used(Vocabulary)("words"))
    with pytest.raises(KeyError), task_memory():
        raise KeyError
    assert cached_ref() is None
