"""What Python workers keep between tasks."""

import weakref

from fleetwise.llm.quality_classifier import features
from fleetwise.llm.store import kept_by_worker


def test_a_later_step_lets_go_of_an_earlier_one():
    words = kept_by_worker("words", set)
    assert kept_by_worker("words", set) is words
    gone = weakref.ref(words)
    del words
    features("some text")
    assert gone() is None
