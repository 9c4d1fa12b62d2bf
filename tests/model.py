"""A plain, event-by-event statement of the window job's rules, used to check the DataFrame code.

It walks arrivals one at a time, exactly as the job describes them: ``M`` is the largest
event time seen before the arrival, the status compares ``M`` with the window end plus the
delay and the lateness, a window fires on time at the first arrival with ``t >= end + O``,
and each late event re-fires its window with the cumulative count.
"""

from __future__ import annotations


def run(arrivals: list[tuple[int, int]], size: int, delay: int, lateness: int):
    """``arrivals`` = [(seq, t_ms)] in arrival order -> (statuses, firings, settled counts)."""
    m = None
    statuses = {}
    counts: dict[int, list[int]] = {}  # window start -> [on_time, late]
    fired: set[int] = set()
    firings = []
    for seq, t in arrivals:
        start = t - (t % size)
        end = start + size
        if m is None or m < end + delay:
            status = "on_time"
        elif m < end + delay + lateness:
            status = "late"
        else:
            status = "dropped"
        statuses[seq] = (start, status)
        c = counts.setdefault(start, [0, 0])
        if status == "on_time":
            c[0] += 1
        elif status == "late":
            c[1] += 1
            fired.add(start)
            firings.append((start, c[0] + c[1], "late", seq))
        # The arrival may close windows: every window with on-time events and no on-time firing yet.
        m_new = t if m is None else max(m, t)
        for w_start in sorted(counts):
            w_end = w_start + size
            on_time, late = counts[w_start]
            if on_time > 0 and ("on", w_start) not in fired and m_new >= w_end + delay and t >= w_end + delay:
                fired.add(("on", w_start))
                fired.add(w_start)
                firings.append((w_start, on_time, "on_time", seq))
        m = m_new
    settled = {w: c[0] + c[1] for w, c in counts.items() if w in fired and c[0] + c[1] > 0}
    return statuses, firings, settled
