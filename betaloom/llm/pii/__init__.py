"""Personal data, found by boosted trees over generously proposed spans.

``candidates`` proposes and describes the spans, ``examples`` makes labelled text, ``model`` fits and calibrates the
trees, and ``detection`` applies them. Texts are searched, scored and redacted by built-in functions alone.
"""
