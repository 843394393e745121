"""Report pages against a plain-Python layout of the same report rows."""

from __future__ import annotations

import pytest

from tallyhawk import jobs
from tallyhawk.plans.report import PAGE_HEADINGS, report_pages

CELLS = ["label", "last_24_hours", "last_7_days", "wow_delta", "lifetime"]


def render(heading: str, rows: list) -> str:
    """Lay out one page the slow, obvious way."""
    rows = sorted(rows, key=lambda r: r["metric_position"])
    table = [PAGE_HEADINGS] + [[r[c] for c in CELLS] for r in rows]
    widths = [max(len(line[i]) for line in table) for i in range(len(CELLS))]

    def line(values):
        return " | ".join([values[0].ljust(widths[0])]
                          + [v.rjust(w) for v, w in zip(values[1:], widths[1:])])

    rule = "-+-".join("-" * w for w in widths)
    return "\n".join([heading, "", line(PAGE_HEADINGS), rule] + [line(v) for v in table[1:]])


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_pages_match_plain_layout(spark, request, which):
    base = request.getfixturevalue(which)
    report = jobs.merchant_report(spark, base).cache()
    pages = report_pages(report).collect()
    by_position: dict[int, list] = {}
    for r in report.collect():
        by_position.setdefault(r["position"], []).append(r)
    assert [p["position"] for p in pages] == sorted(by_position)
    for p in pages:
        rows = by_position[p["position"]]
        assert len(rows) == 10
        assert p["page"] == render(rows[0]["heading"], rows), p["position"]
        assert p["merchant_id"] == rows[0]["merchant_id"]


def test_repeated_watch_ids_get_their_own_pages(spark):
    # Made-up report rows: merchant 7 is watched twice, with a long non-ASCII label.
    rows = []
    for position, merchant in [(1, 7), (2, 8), (3, 7)]:
        for m in range(1, 11):
            label = "Überlange Kennzahl" if m == 3 else f"Metric {m}"
            rows.append((position, merchant, f"Shop {merchant} (Merchant ID: {merchant})", m,
                         label, f"{m * position:,}", "N/A", "+1.00" if m % 2 else "0", "$1,234.50"))
    report = spark.createDataFrame(
        rows, "position int, merchant_id bigint, heading string, metric_position int, "
              "label string, last_24_hours string, last_7_days string, wow_delta string, "
              "lifetime string")
    pages = report_pages(report).collect()
    assert [(p["position"], p["merchant_id"]) for p in pages] == [(1, 7), (2, 8), (3, 7)]
    as_dicts = [dict(zip(report.columns, r)) for r in rows]
    for p in pages:
        mine = [r for r in as_dicts if r["position"] == p["position"]]
        assert p["page"] == render(mine[0]["heading"], mine)
    assert "Überlange Kennzahl | " in pages[0]["page"]
