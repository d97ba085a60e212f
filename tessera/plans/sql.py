"""SQL fragments shared by the DuckDB statements of the jobs' answers."""

# Tokens of `value` split at single spaces: an empty line gives one empty
# token, trailing spaces are dropped, a line of spaces gives none.
SPACE_TOKENS = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, ' '), ' ') END"
)

# The same rule with underscore as the separator.
UNDERSCORE_PIECES = (
    "CASE WHEN value = '' THEN [''] WHEN rtrim(value, '_') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(value, '_'), '_') END"
)

# Tokens of a decoded message payload `text`; null gives no token.
TEXT_TOKENS = (
    "CASE WHEN text IS NULL THEN []::VARCHAR[] WHEN text = '' THEN [''] "
    "WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[] ELSE string_split(rtrim(text, ' '), ' ') END"
)
