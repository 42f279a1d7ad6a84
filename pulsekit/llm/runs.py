"""Reading rows that Spark has sorted by a key, run by run."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd


def whole_runs(frames: Iterable[pd.DataFrame], key: str) -> Iterator[pd.DataFrame]:
    """Regroup the batches of a sorted partition so that no run of equal keys is cut.

    Holds one batch and the run that is still open.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = frame[key].iat[-1]
        start = int(frame[key].searchsorted(last, side="left"))
        if start or (held and held[-1][key].iat[-1] != last):
            if start == 0:
                yield pd.concat(held, ignore_index=True) if len(held) > 1 else held[0]
            else:
                yield pd.concat([*held, frame.iloc[:start]], ignore_index=True)
            held = []
        held.append(frame.iloc[start:])
    if held:
        yield pd.concat(held, ignore_index=True)
