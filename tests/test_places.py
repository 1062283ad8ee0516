"""Texts of pages and their places come in small portions, however many pages a task gets at once."""

from lapse.functions import places


def test_pages_are_read_in_portions(spark, monkeypatch):
    monkeypatch.setattr(places, "PAGES", 2)
    pages = spark.createDataFrame([("a", k, f'<p class="x">n{k}</p>' if k else None) for k in range(7)], "crawl_id string, page_no int, html string").coalesce(1)
    assert [(r.page_no, r.text) for r in places.read_places(pages).collect()] == [(k, f"n{k}") for k in range(1, 7)]
    sizes = []

    class Pages:
        """Stands in for the table, to see what one batch of pages gives."""

        schema = pages.schema

        def select(self, *columns):
            return self

        def mapInArrow(self, run, schema):
            sizes.extend(b.num_rows for b in run(pages.toArrow().combine_chunks().to_batches()))

    places.read_places(Pages())
    assert sizes == [1, 2, 2, 1]
