"""The shared session for the operator tests."""
from tests.conftest import sf001, spark  # re-exported fixtures
