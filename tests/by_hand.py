"""Naive record-at-a-time reference implementations of the library's logic, used to compute expected results."""

from __future__ import annotations

import heapq
import io
import itertools
import json
import math
import re
import struct
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

from tillstream.schemas import INVOICE_FIELDS

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)


def varint(number: int) -> bytes:
    remaining = 2 * number if number >= 0 else -2 * number - 1
    encoded = b""
    while remaining > 127:
        remaining, encoded = remaining // 128, encoded + bytes([128 + remaining % 128])
    return encoded + bytes([remaining])


def avro_bytes(line: Sequence) -> bytes:
    encoded = b""
    for field, value in zip(INVOICE_FIELDS, line):
        if field.optional:
            encoded += varint(int(value is not None))
        if isinstance(value, str):
            encoded += varint(len(value.encode())) + value.encode()
        elif value is not None:
            encoded += (
                varint(value) if field.type == "int" else struct.pack("<d", value)
            )
    return encoded


def decode_avro_line(payload: bytes) -> tuple | None:
    """Decode an invoice line from an Avro payload, or return None if it is malformed."""
    stream = io.BytesIO(payload)

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(payload) - stream.tell():
            raise ValueError
        return stream.read(size)

    def read_int(low: int = -(2**31), high: int = 2**31) -> int:
        varint_bytes = [read_bytes(1)[0]]
        while varint_bytes[-1] > 127:
            varint_bytes.append(read_bytes(1)[0])
        value_bits, sign_bit = divmod(
            sum(byte % 128 * 128**i for i, byte in enumerate(varint_bytes)), 2
        )
        if not low <= (number := -value_bits - 1 if sign_bit else value_bits) < high:
            raise ValueError
        return number

    readers = {
        "int": read_int,
        "string": lambda: read_bytes(read_int()).decode(),
        "double": lambda: struct.unpack("<d", read_bytes(8))[0],
    }
    try:
        return tuple(
            None if field.optional and not read_int(0, 2) else readers[field.type]()
            for field in INVOICE_FIELDS
        )
    except ValueError:
        return None


def parse_json_object(payload: bytes | None) -> dict | None:
    try:
        parsed = json.loads((payload or b"").decode(), parse_constant=int)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def convert_json_field(value, field_type: str, booleans: bool = True):
    """Cast a parsed JSON value to ``field_type``, or return None if it is null or cannot be cast."""
    if field_type == "string":
        is_string_or_null = value is None or isinstance(value, str)
        return (
            value
            if is_string_or_null
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )
    if field_type == "iso_millis":
        return iso_millis(value) if isinstance(value, str) else None
    pattern = (
        r"[+-]?\d+" if field_type == "int" else r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"
    )
    if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII):
        value = float(value)
    if (
        not isinstance(value, int | float)
        or not math.isfinite(value)
        or (isinstance(value, bool) and not booleans)
    ):
        return None
    if field_type == "double":
        return float(value)
    return int(value) if -(2**31) <= int(value) < 2**31 else None


def validate_message(message: bytes | None, fields: Sequence) -> tuple:
    """Return (converted values, None) for a valid message, otherwise (None, (rejection reason, field name))."""
    parsed = parse_json_object(message)
    if parsed is None:
        return None, ("not_object" if message else "no_value", None)
    if missing := [field.name for field in fields if field.name not in parsed]:
        return None, ("missing_field", missing[0])
    values = [convert_json_field(parsed[field.name], field.type) for field in fields]
    if invalid := [
        field.name
        for field, value in zip(fields, values)
        if value is None and field.type != "string"
    ]:
        return None, ("bad_field", invalid[0])
    return values, None


def iso_millis(text: str) -> int | None:
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([T ](?!24)\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
        re.ASCII,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    return (parsed.replace(tzinfo=parsed.tzinfo or UTC) - EPOCH) // MILLISECOND


def count_windows(
    event_times: Iterable[datetime], size: float, disorder: float, lateness: float
) -> tuple[list, list, Counter]:
    """The firings, the positions of the dropped events and the counts per window end, for times in arrival order."""
    size, disorder, lateness = size * SECOND, disorder * SECOND, lateness * SECOND
    watermark, counts, pending_ends, firings, dropped = (
        datetime.min.replace(tzinfo=UTC),
        Counter(),
        set(),
        [],
        [],
    )
    for index, event_time in enumerate(event_times):
        end = event_time - (event_time - EPOCH) % size + size
        if end + lateness <= watermark:
            dropped.append(index)
            continue
        counts[end] += 1
        if end <= watermark:
            firings.append(
                (end - size, end, "late", counts[end], watermark - MILLISECOND)
            )
        else:
            pending_ends.add(end)
        watermark = max(watermark, event_time - disorder)
        ready_ends = {end for end in pending_ends if end <= watermark}
        firings += [
            (end - size, end, "on_time", counts[end], watermark - MILLISECOND)
            for end in ready_ends
        ]
        pending_ends -= ready_ends
    return firings, dropped, counts


def user_stats(
    events: Iterable[Sequence],
    rules: Iterable[Sequence],
    lifetime: float,
    interval: float,
) -> list[tuple]:
    """Replay value events and rules, given in the stored log schemas, into (kind, user, time, count, sum) rows."""
    queue = [
        (time, 0, record_id, user, amount)
        for record_id, time, user, _, amount, _ in events
    ]
    queue += [(time, 1, rule_id, user, None) for rule_id, time, user in rules]
    heapq.heapify(queue)
    values_by_user = defaultdict(list)
    blocked_users = set()
    users_with_timer = set()
    rows = []
    timer_ids = itertools.count()
    while queue:
        now, entry_type, _, user, amount = heapq.heappop(queue)
        if entry_type == 0 and user not in blocked_users:
            values_by_user[user].append((now, amount))
        unexpired = [
            value
            for added_at, value in values_by_user[user]
            if now - added_at < lifetime * SECOND
        ]
        if entry_type == 1:
            blocked_users.add(user)
            rows.append(("rule", user, now, None, None))
        elif entry_type == 0 and user in blocked_users:
            rows.append(("ignored_event", user, now, None, None))
        elif entry_type == 0:
            rows.append(("event", user, now, len(unexpired), math.fsum(unexpired)))
            if user not in users_with_timer:
                users_with_timer.add(user)
                fire_at = (now + max(interval, 1) * SECOND).replace(microsecond=0)
                heapq.heappush(queue, (fire_at, 2, next(timer_ids), user, None))
        elif user in blocked_users or not unexpired:
            users_with_timer.remove(user)
        else:
            rows.append(("tick", user, now, len(unexpired), math.fsum(unexpired)))
            heapq.heappush(
                queue, (now + interval * SECOND, 2, next(timer_ids), user, None)
            )
    return rows


def area_under_roc(labels: Sequence[bool], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the probability that a positive example outscores a negative one, counting ties as 0.5."""
    u_statistic = negatives = 0
    for _, group in itertools.groupby(
        sorted(zip(scores, labels)), key=lambda pair: pair[0]
    ):
        label_counts = Counter(label for _, label in group)
        u_statistic += label_counts[True] * (negatives + label_counts[False] / 2)
        negatives += label_counts[False]
    return u_statistic / (negatives * (len(labels) - negatives))
