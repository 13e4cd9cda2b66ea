"""Reference SQL (DuckDB) for the example, split and label jobs of the classifier."""

from cinelake.plans.analytics_sql import PREPARED, SPACE_CHARS

EXAMPLES = PREPARED + f"""
, examples AS (
  SELECT id,
         coalesce(nullif(title, ''), '') || ' ' || coalesce(nullif(summary, ''), '') AS text,
         coalesce(list_filter(list_transform(string_split(array_to_string(resolved, ', '), ','),
                                             lambda g: trim(g, {SPACE_CHARS})),
                              lambda g: g <> '')[1], 'Unknown') AS label
  FROM prepared
)
"""

TRAINING_EXAMPLES_SQL = EXAMPLES + "SELECT id, text, label FROM examples"

TRAIN_TEST_SPLIT_SQL = EXAMPLES + """
SELECT id, CAST(('0x' || substr(md5('42:' || id), 1, 8)) AS UBIGINT) % 100 < 20 AS is_test FROM examples
"""

LABEL_INDEX_SQL = EXAMPLES + """
SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_index
FROM (SELECT DISTINCT label FROM examples)
"""

ALL = {
    "training_examples": TRAINING_EXAMPLES_SQL,
    "train_test_split": TRAIN_TEST_SPLIT_SQL,
    "label_index": LABEL_INDEX_SQL,
}
