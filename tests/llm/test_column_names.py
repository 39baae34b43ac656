"""Filters of whole rows keep all columns, whatever their names."""

from __future__ import annotations

from dayloom.llm import decontaminate, jaccard, secret_scan


def test_names_that_operators_use_themselves(spark):
    names = ["exact", "n_near", "doc_key", "_words", "_true", "_match", "_found", "_tokens", "_secrets", "_apart",
             "_doc_key", "_copy", "group", "item_id", "a.b", "given_0"]
    # The password is made up for the test.
    texts = ["one two three four five six seven eight nine ten eleven", "a short text with password=hunter22 inside", None, ""]
    rows = [(*[f"{n}{i}" for n in names[:8]], i, text, *[f"{n}{i}" for n in names[8:]]) for i, text in enumerate(texts)]
    schema = ", ".join([*[f"`{n}` string" for n in names[:8]], "doc_id long", "text string", *[f"`{n}` string" for n in names[8:]]])
    docs = spark.createDataFrame(rows, schema)
    items = spark.createDataFrame([(1, texts[0])], "item_id long, text string")
    results = {"clean": decontaminate.uncontaminated(docs, items), "hidden": secret_scan.redacted(docs),
               "distinct": jaccard.one_of_each(docs)}
    for name, result in results.items():
        assert result.columns == docs.columns
        found = {r.doc_id: tuple(r) for r in result.collect()}
        assert set(found) == ({1, 2, 3} if name == "clean" else {0, 1, 2, 3})
        for i, row in found.items():
            expected = list(rows[i])
            if name == "hidden" and i == 1:
                assert "hunter22" not in row[9]
                expected[9] = row[9]
            assert row == tuple(expected)
