"""The session of the library's tests."""

from tests.conftest import spark

__all__ = ["spark"]
