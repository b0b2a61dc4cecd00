"""Render a chart's aggregated points as a self-contained HTML page that needs no JavaScript or network access."""

from __future__ import annotations

from collections.abc import Sequence
from html import escape
from itertools import groupby
from typing import NamedTuple

# The colour-blind-safe Okabe-Ito palette. Series without an assigned colour fall back to grey.
_COLOURS = ("#0072b2", "#d55e00", "#009e73", "#e69f00", "#cc79a7", "#56b4e9", "#000000")
_GREY = "#999999"

_STYLE = """
body{font:14px system-ui;max-width:720px;margin:24px auto;color:black;background:white}
h1{font-size:18px} h2{font-size:14px} th{font-weight:400;text-align:right;white-space:nowrap} th,td{padding:2px 8px}
.bars{width:100%} .bars th{width:1%} .bars td{display:flex;gap:2px;align-items:center}
i{display:inline-block;height:14px;background:currentColor} i:last-of-type{border-radius:0 4px 4px 0}
p i{width:14px;margin:0 4px -2px 12px} text{fill:currentColor;font-size:12px} line{stroke:#8884}
polyline{fill:none;stroke:currentColor;stroke-width:2} circle{fill:currentColor;stroke:white;stroke-width:2}
"""
_LEFT, _RIGHT, _TOP, _BOTTOM = 70, 670, 20, 240


class Point(NamedTuple):
    """A chart data point. ``x`` is its position on the axis and ``label`` is the axis label for that position."""

    x: int
    label: str
    series: str
    value: float


def render_chart_page(
    title: str, points: Sequence[Point], series_order: Sequence[str], *, lines: bool
) -> str:
    """Render a line or stacked bar chart with a legend, per-point tooltips and a data table.

    Colours are assigned by position in ``series_order``, so they are consistent across runs. A larger palette
    would be hard to distinguish, so each remaining series is drawn in grey in its own titled panel.
    """
    points_by_series: dict[str, list[Point]] = {}
    for point in sorted(points):
        points_by_series.setdefault(point.series, []).append(point)
    colours = {
        name: colour
        for name, colour in zip(series_order, _COLOURS, strict=False)
        if name in points_by_series
    }
    render_chart = _render_line_chart if lines else _render_bar_chart

    parts = []
    if colours:
        legend = "".join(
            f'<i style="color:{colour}"></i>{escape(name)}'
            for name, colour in colours.items()
        )
        coloured_points = sorted(
            (point for name in colours for point in points_by_series[name]),
            key=lambda point: point.x,
        )
        parts += [
            f"<p>{legend}</p>" if len(series_order) > 1 else "",
            render_chart(coloured_points, colours),
        ]
    for name in sorted(points_by_series.keys() - colours.keys()):
        parts += [
            f"<h2>{escape(name)}</h2>",
            render_chart(points_by_series[name], {name: _GREY}),
        ]
    if points:
        rows = "".join(
            f"<tr><th>{escape(p.label)}<td>{escape(p.series)}<td>{_number(p.value)}"
            for p in sorted(points)
        )
        parts.append(f"<details><summary>Data</summary><table>{rows}</table></details>")
    body = "".join(parts) or "<p>This run has no data for this chart.</p>"
    head = (
        f'<meta charset="utf-8"><title>{escape(title)}</title><style>{_STYLE}</style>'
    )
    return f'<!DOCTYPE html><html lang="en"><head>{head}</head><body><h1>{escape(title)}</h1>{body}</body></html>'


def _render_bar_chart(points: Sequence[Point], colours: dict[str, str]) -> str:
    bars = [list(stack) for _, stack in groupby(points, lambda point: point.x)]
    totals = [sum(point.value for point in stack) for stack in bars]
    rows = []
    for stack, total in zip(bars, totals, strict=True):
        segments = "".join(
            f'<i style="color:{colours[p.series]};width:{80 * p.value / max(totals):.2f}%" title="{_format_tooltip(p)}"></i>'
            for p in stack
        )
        rows.append(
            f"<tr><th>{escape(stack[0].label)}<td>{segments}&nbsp;{_number(total)}"
        )
    return f'<table class="bars">{"".join(rows)}</table>'


def _render_line_chart(points: Sequence[Point], colours: dict[str, str]) -> str:
    first = points[0]
    last = points[-1]
    max_value = max(point.value for point in points) or 1

    def to_svg_coords(point: Point) -> tuple[int, int]:
        x_fraction = (
            (point.x - first.x) / (last.x - first.x) if last.x > first.x else 0.5
        )
        return round(_LEFT + x_fraction * (_RIGHT - _LEFT)), round(
            _BOTTOM - point.value / max_value * (_BOTTOM - _TOP)
        )

    elements = []
    for y, value in ((_TOP, max_value), (_BOTTOM, 0)):
        elements.append(f'<line x1="{_LEFT}" x2="{_RIGHT}" y1="{y}" y2="{y}"/>')
        elements.append(
            f'<text x="{_LEFT - 10}" y="{y + 4}" text-anchor="end">{_number(value)}</text>'
        )
    for x, label in {
        to_svg_coords(endpoint)[0]: endpoint.label for endpoint in (first, last)
    }.items():
        elements.append(
            f'<text x="{x}" y="{_BOTTOM + 22}" text-anchor="middle">{escape(label)}</text>'
        )
    for name, colour in colours.items():
        markers = [
            (*to_svg_coords(point), _format_tooltip(point))
            for point in points
            if point.series == name
        ]
        path = " ".join(f"{x},{y}" for x, y, _ in markers)
        circles = "".join(
            f'<circle cx="{x}" cy="{y}" r="5"><title>{tooltip}</title></circle>'
            for x, y, tooltip in markers
        )
        elements.append(
            f'<g style="color:{colour}"><polyline points="{path}"/>{circles}</g>'
        )
    return f'<svg viewBox="0 0 720 270" role="img">{"".join(elements)}</svg>'


def _format_tooltip(point: Point) -> str:
    return escape(f"{point.label}, {point.series}: {_number(point.value)}")


def _number(value: float) -> str:
    return f"{value:,.2f}".rstrip("0").rstrip(".")
