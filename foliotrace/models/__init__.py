"""Language model integration: call signatures, an HTTP client and a few fixed procedures."""
