"""Shared test helpers. All people, addresses and payments here and in the tests are synthetic."""
