"""Test suite for hazeline."""

import pytest

pytest.register_assert_rewrite("tests.support")
