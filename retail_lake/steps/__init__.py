"""Individual build steps that can be run in isolation to inspect their effect on the data."""
