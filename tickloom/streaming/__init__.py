"""Tables maintained with Structured Streaming that tolerate arbitrarily late and duplicate rows."""
