"""Naive reference implementations of the alarm rules, used to verify the production code."""

import random
from collections import Counter, defaultdict
from typing import NamedTuple


class Sighting(NamedTuple):
    """A position reading, with times in seconds. Field order defines sort order within a batch."""

    read: int
    arrival: int
    offset: int
    flag: int
    sensor: str


class Step(NamedTuple):
    batch: int
    sighting: Sighting
    accepted: bool
    mode: str | None
    last_two: list[Sighting]


def random_readings(rng: random.Random, last_tick: int) -> list[tuple[int, str]]:
    """Generate one home's ``(tick, kind)`` readings, with gaps around a ten-second timeout."""
    readings, tick = [], 0
    while (tick := tick + rng.choice([0, 1, 2, 9, 10, 11, 12, 25])) <= last_tick:
        readings.append((tick, rng.choice(["mc", "hw"])))
    return readings


def simulate_home_counts(
    readings, last_tick: int, timeout: int
) -> dict[int, Counter | None]:
    """Return a home's reading counts by kind for each tick from 0, or None while timed out."""
    counts_by_tick = {}
    counts = Counter()
    last_seen_tick = 0
    for tick in range(last_tick + 1):
        kinds = [kind for reading_tick, kind in readings if reading_tick == tick]
        if kinds:
            counts = (counts or Counter()) + Counter(kinds)
            last_seen_tick = tick
        if tick - last_seen_tick >= timeout:
            counts = None
        counts_by_tick[tick] = counts
    return counts_by_tick


def random_track(rng: random.Random, length: int) -> list[Sighting]:
    """Generate sightings with ties, duplicates, clock skew in both directions, and flags 0 to 3."""
    track, arrival = [], 100
    for offset in range(length):
        arrival += rng.choice([0, 0, 0, 1, 1, 20, 60, 120, 180])
        read_time = arrival - rng.choice([0, 0, 0, 0, 1, 2, 90, -30])
        flag = rng.choice([0, 0, 0, 1, 1, 1, 2, 3])
        sighting = Sighting(
            read_time, arrival, offset, flag, f"s{flag}{rng.choice('ab')}"
        )
        track += [sighting] * rng.choice([1, 1, 1, 2, 3])
    return track


def simulate_track(track, interval: int, idle: float = float("inf")) -> list[Step]:
    """Return the outcome and resulting state for each sighting in a track, in processing order."""
    steps, history = [], []
    for batch, sighting in sorted((s.arrival // interval * interval, s) for s in track):
        if steps and batch - steps[-1].batch > idle:
            history = []
        accepted = all(sighting.read >= previous.read for previous in history)
        is_crossing = (
            accepted
            and history
            and {history[-1].flag, sighting.flag} in ({0, 1}, {2, 3})
        )
        mode = {1: "Leave"}.get(sighting.flag, "Enter") if is_crossing else None
        history += [sighting] * accepted
        steps.append(Step(batch, sighting, accepted, mode, history[-2:]))
    return steps


def select_net_crossings(steps: list[Step]) -> list[Step]:
    """Return the crossings that trigger alarms."""
    crossings_by_batch = defaultdict(dict)
    for step in steps:
        if step.mode:
            crossings_by_batch[step.batch].setdefault(step.sighting.read, step)
    alarms = []
    for by_second in crossings_by_batch.values():
        first_and_last = by_second[min(by_second)], by_second[max(by_second)]
        alarms += {step.mode: step for step in first_and_last}.values()
    return alarms
