"""Tests that potentially superlinear operations do bounded work and still return exact results."""
