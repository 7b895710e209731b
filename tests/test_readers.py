"""Author suggestions, alerts and erasure: brute force, reruns and what is left. All rows are made up."""

import datetime as dt

from shelfwise.operators import erasure, suggestions
from tests.sqlcheck import rows_of


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def test_suggestions_equal_all_distances(spark):
    authors = ["maría lópez, john smith", "john smith", "", " , ", "jon smythe", "émile zola", "zola", "li wei,li", "joan smit", "ann"]
    texts = ["jhon smith", "maria", "zolla", "", "%", "qqqqqqqqqqqqqqqqqqqq", "smithjohn", "𝒛ola"]
    catalog = spark.createDataFrame([(a,) for a in authors], "authors string")
    uses = {}
    for string in authors:
        names = [n.strip() for n in string.split(",")]
        for piece in {*names, *string.replace(",", " ").split()} - {""}:
            uses[piece] = uses.get(piece, 0) + 1
    expected = [(t, i + 1, s, d, n) for t in texts for i, (d, n, s) in enumerate(
        sorted(((_edits(t, s), n, s) for s, n in uses.items()), key=lambda x: (x[0], -x[1], x[2]))[:5])]
    names = suggestions.author_names(catalog)
    frame = spark.createDataFrame([(t,) for t in texts], "author_text string")
    assert sorted(rows_of(suggestions.author_suggestions(frame, names))) == sorted(expected)
    assert rows_of(suggestions.author_suggestions(frame, names.limit(0))) == []


def test_lines_that_name_a_reader(spark):
    lines = ['{"user_id": 1}', '{"user_id" : "1", "item', '{"user_id":12}', '{"item_id": 1}', "", None, '{"user_id":null,"user_id":1',
             '"user_id":\t-1']
    frame = spark.createDataFrame([(line,) for line in lines], "line string")
    named = [row[0] for row in frame.select(erasure.line_names_reader([1, 3])).collect()]
    assert named == [True, True, False, False, False, False, True, False]
    assert not any(row[0] for row in frame.select(erasure.line_names_reader([])).collect())
