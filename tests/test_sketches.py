"""Approximate counts stay within their stated error of the exact answers."""

import math

import pytest


def test_monthly_rating_activity(spark, data_root):
    from tests.sqlcheck import duck_for
    from shelfwise.plans.report_jobs import monthly_rating_activity
    d = f"{data_root}/sf0.01"
    got = {r.month: r for r in monthly_rating_activity(spark, d).collect()}
    exact = duck_for(d).sql("""
        SELECT CAST(date_trunc('month', rated_at) AS DATE) AS m, count(*), count(rating),
               count(DISTINCT item_id), count(DISTINCT user_id),
               CAST(printf('%.2f', sum(rating) / count(rating)) AS DOUBLE)
        FROM book_ratings GROUP BY 1""").fetchall()
    assert set(got) == {row[0] for row in exact}
    for m, n, rated, books, raters, avg in exact:
        r = got[m]
        assert (r.n_rows, r.n_rated, r.avg_rating) == (n, rated, avg)
        assert abs(r.n_books_est - books) <= 0.05 * books
        assert abs(r.n_raters_est - raters) <= 0.05 * raters
