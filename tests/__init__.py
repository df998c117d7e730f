"""Library test suite. Set TEST_DATA_DIR to the sample data directory."""
