"""Column expressions shared by the jobs: tokenizing, number validation,
byte decoding and time bucketing. All of them stay inside the JVM."""
from tessera.functions.tokens import join_chars, nth_of_trimmed, nth_token, split_single, token_count

__all__ = [
    "join_chars",
    "nth_of_trimmed",
    "nth_token",
    "split_single",
    "token_count",
]
