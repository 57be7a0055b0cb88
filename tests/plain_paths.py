"""Path templates resolved in plain Python, to compare the library's results with."""

from __future__ import annotations

import datetime as dt
import json
import re

FORMATS = {"yyyy-MM-dd": "%Y-%m-%d", "yyyyMMdd": "%Y%m%d", "HH": "%H", "yyyy": "%Y", "MM": "%m", "dd": "%d"}


def plain_path(base: str | None, segments: str | None, clock: str) -> str | None:
    """The folder a template names at a clock, or None when it cannot resolve."""
    if not base:
        return None
    path = base.rstrip("/") + "/"
    for segment in json.loads(segments or "[]"):
        text = segment.get("value")
        if (segment.get("type") or "").lower() == "date":
            at = dt.datetime.fromisoformat(clock)
            flags = dict(re.findall(r"-([dhf]) +([^ ]+)", text or "-d 0 -h 0 -f yyyy-MM-dd"))
            if set(flags) != set("dhf") or not re.fullmatch(r"-?\d+ -?\d+", f"{flags['d']} {flags['h']}"):
                return None
            at -= dt.timedelta(days=int(flags["d"]), hours=int(flags["h"]))
            text = str(at.hour) if flags["f"] == "H" else at.strftime(FORMATS[flags["f"]])
        if text is None:
            return None
        path += f"{segment['key']}={text}/" if segment.get("key") else f"{text}/"
    return path
