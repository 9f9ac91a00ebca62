"""Builders for small test warehouses. All names, tickets and corrupted records are synthetic."""

from __future__ import annotations

import json
import os
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from deskmart.feeds import FIELDS, csv_feed, json_feed, xml_feed
from deskmart.schemas import INPUT_TABLES, TableSpec

OPEN_END = datetime(2099, 12, 31)
JSON_SOURCE, XML_SOURCE, CSV_SOURCE = 1, 2, 3

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ACTIVE_FIELDS = {
    "active_flag": 1,
    "start_date": datetime(2020, 1, 1),
    "end_date": datetime(2999, 12, 31),
}
_AREAS = ("BILLS & FEES", 'THE "BOX" | <TV>', "CAFÉ", "LOGIN")
_AGENTS = ("BOT", "ANNA", "ÅKE", "BORIS", "CHEN", "DORA")
_CUSTOMER_TYPES = ("GUEST", "MEMBER")
_STATUSES = ("RESOLVED", "RESOLVED", "WAITING", "ON HOLD", "Resolved", None)
_DEFAULT_RECORD = {
    "support_area": "LOGIN",
    "contact_status": "COMPLETED",
    "channel": "CALL",
    "customer_type": "GUEST",
    "ticket_status": "RESOLVED",
    "solution": "GUIDE",
}


def write_rows(path: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    schema = pa.schema(
        [(name, _ARROW_TYPES[dtype]) for name, dtype in spec.types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def add_stream_file(folder: Path, spec: TableSpec, rows: Iterable[dict]) -> None:
    """Atomically add a file to a streaming source, with a later mtime than the existing files."""
    file_index = len(list(folder.glob("*.parquet")))
    temp_path = folder / "_upload"
    write_rows(temp_path, spec, rows)
    os.utime(temp_path, (1_700_000_000 + file_index,) * 2)
    temp_path.rename(folder / f"{file_index}.parquet")


def warehouse(folder: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `folder` and return its path.

    Unless overridden in `tables`, the source registry and dimensions get a few default rows
    and all other tables are empty.
    """
    rows_by_table = {**_make_registry_and_dimensions(), **tables}
    for spec in INPUT_TABLES:
        write_rows(
            folder / f"{spec.name}.parquet", spec, rows_by_table.get(spec.name, [])
        )
    return str(folder)


def make_sources(**changes: object) -> list[dict]:
    names = {JSON_SOURCE: "KARTUMO", XML_SOURCE: "FAREWISP", CSV_SOURCE: "ORV&TEL"}
    fields = {
        "source_file_type": "ANY",
        "dataload_strategy": "INCREMENTAL",
        **_ACTIVE_FIELDS,
        **changes,
    }
    return [
        {"source_id": id_, "source_name": name, **fields} for id_, name in names.items()
    ]


def version(mart_id: int, ticket: int, **changes: object) -> dict:
    """Build a mart row for the active version of a ticket from the CSV source."""
    return {
        "mart_id": mart_id,
        "source_id": CSV_SOURCE,
        "source_system_identifier": f"ORV&TEL - {ticket}",
        "source_hash_key": f"hash {mart_id}",
        "data_load_id": 1,
        "is_valid_data": 1,
        "active_flag": 1,
        "start_date": datetime(2024, 1, 1),
        "end_date": OPEN_END,
        **changes,
    }


def make_csv_line(ticket: object, **changes: object) -> str:
    formatted = {"contact_date": "04012024093000", "duration": 60, "after_work": 5}
    record = {"agent": "ANNA3", "first_contact": 1, "rating": "GOOD", **formatted}
    record = {"ticket": ticket, **_DEFAULT_RECORD, **record, **changes}
    cells = ("" if record[name] is None else str(record[name]) for name in FIELDS)
    return "|".join('"{}"'.format(cell.replace('"', '""')) for cell in cells)


def make_ticket_file(
    file_number: object, *lines: str, uploaded_at: datetime = datetime(2024, 4, 1)
) -> list:
    file_name = f"{file_number}_ORV&TEL_Data_{uploaded_at:%m%d}.csv"
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "uploaded_at": uploaded_at,
            "line": line,
        }
        for line_no, line in enumerate(["|".join(csv_feed.HEADER), *lines], start=1)
    ]


def make_json_doc(serial: object, ticket: object, **changes: object) -> str:
    formatted = {
        "contact_date": "01/04/2024 09:30:00",
        "duration": 60,
        "after_work": 65,
    }
    record = {"agent": "ANNA1", "first_contact": "YES", "rating": 7, **formatted}
    record = {"ticket": ticket, **_DEFAULT_RECORD, **record, **changes}
    values = {key: record[name] for key, name in zip(json_feed.KEYS, FIELDS)}
    return json.dumps({**values, "serial_number": serial})


def make_xml_payload(serial: object, ticket: object, **changes: object) -> str:
    formatted = {
        "contact_date": "20240401093000",
        "duration": "0:01:00",
        "after_work": "0:00:05",
    }
    record = {
        "agent": "ANNA2",
        "first_contact": "TRUE",
        "rating": 4,
        "stamp": None,
        **formatted,
    }
    record = {"ticket": ticket, **_DEFAULT_RECORD, **record, **changes}
    values = [serial, *[record[name] for name in FIELDS], record["stamp"]]
    elements = (
        f"<{tag} />" if value is None else f"<{tag}>{escape(str(value))}</{tag}>"
        for tag, value in zip(xml_feed.TAGS, values)
    )
    return f"<RECORD>{''.join(elements)}</RECORD>"


def make_message(offset: int, payload: str | None, minute: float = 0) -> dict:
    received_at = datetime(2024, 4, 1) + timedelta(minutes=minute)
    return {"msg_offset": offset, "received_at": received_at, "payload": payload}


def unruly_tables(seed: int) -> dict[str, list[dict]]:
    """Generate random tables with nulls, ties and malformed records.

    The data is skewed toward one ticket and one agent. Timestamps cluster around
    2024-03-10 02:00, the daylight saving time gap in New York.
    """
    rng = random.Random(seed)
    messages = _make_dirty_messages(rng)
    archived_payloads = [row["payload"] for row in messages[::4] if row["payload"]]
    rules = [
        (CSV_SOURCE, "SUPPORT_CATEGORY", '"LOGIN", "THE ""BOX"" | <TV>"'),
        (CSV_SOURCE, "DURATION", "5 - 99999999999999999999"),
        (CSV_SOURCE, "TICKET_IDENTIFIER", "ABOVE ZERO"),
        (CSV_SOURCE, "DATE_OF_CALL", "FROM 2024-02-30"),
        (JSON_SOURCE, "CONTACT_DATE", "FROM 2024-03-10"),
        (JSON_SOURCE, "RATING", "1 - 10"),
        (JSON_SOURCE, "rating", "1 - 10"),
        (XML_SOURCE, "CONTACT_DURATION", "ABOVE ZERO"),
        (XML_SOURCE, "SUPPORT_IDENTIFIER", "1 - 20"),
        (XML_SOURCE, "AGENT_CODE", "ANY CODE"),
    ]
    return {
        "feed_sources": make_sources(last_loaded_record_id=2),
        "interaction_mart": _make_dirty_mart(rng),
        "ticket_lines": _make_dirty_lines(rng),
        "interaction_docs": _make_dirty_docs(rng),
        "stream_messages": messages,
        "stream_archive": [
            {"archive_id": 2 * i, "stream_record_id": 7, "streaming_data": payload}
            for i, payload in enumerate(archived_payloads[:40])
        ],
        "data_loads": [
            {
                "data_load_id": id_,
                "dag_id": rng.choice([None, "manual__2024-04-30", f"run {id_}"]),
                "load_status": rng.choice(["SUCCESS", "SUCCESS", "RUNNING", "success"]),
                "load_start_date": _random_timestamp(rng),
                "load_duration": rng.choice(
                    [None, "3 seconds", "1.25 seconds", "1. seconds"]
                ),
                **dict.fromkeys(
                    ["upsert_count", "valid_count", "invalid_count"],
                    rng.choice([None, 0, 9]),
                ),
            }
            for id_ in range(2, 20)
        ],
        "data_dictionary": [
            dict(
                zip(["source_id", "field_name", "values_allowed"], rule),
                **_ACTIVE_FIELDS,
            )
            | {"data_dictionary_id": id_, "data_type": "ANY"}
            for id_, rule in enumerate(rules)
        ],
        "column_catalog": [
            {
                "table_column_id": id_,
                "table_name": "Interaction_Mart",
                "data_type": "ANY",
                **_ACTIVE_FIELDS,
            }
            | {"column_name": name, "field_length": length}
            for id_, (name, length) in enumerate(
                [
                    ("QUERY_STATUS", 99),
                    ("query_status", 7),
                    ("AGENT_ID", 1),
                    ("GONE ", None),
                ]
            )
        ],
        "dimension_requests": _make_dirty_requests(rng),
    }


def _make_dirty_requests(rng: random.Random) -> list[dict]:
    dimensions = ["agent", "support_area", "customer_type"] * 3 + ["team", None]
    name_parts = ["A", "B", "é" * 255] * 4 + ["x" * 256, "", None]
    names = [
        *_AREAS,
        *_CUSTOMER_TYPES,
        "ANNA",
        "CAFE",
        "ANNA1",
        "DORA2",
        "anna3",
        "LOGN",
        *name_parts[-4:],
    ]
    return [
        {
            "request_id": 3 * i,
            "dimension": rng.choice(dimensions),
            "source_id": rng.choice([1, 2, 3, 1, 2, 3, 0, None]),
            "name": rng.choice(names),
            **{
                f"{part}_name": rng.choice(name_parts)
                for part in ("first", "middle", "last")
            },
        }
        for i in rng.sample(range(400), 400)
    ]


def _make_registry_and_dimensions() -> dict[str, list[dict]]:
    def make_dimension(
        id_column: str, name_column: str, names: Sequence[str]
    ) -> list[dict]:
        return [
            {
                id_column: 10 * source_id + i,
                name_column: name,
                "source_id": source_id,
                **_ACTIVE_FIELDS,
            }
            for source_id in (JSON_SOURCE, XML_SOURCE, CSV_SOURCE)
            for i, name in enumerate(names)
        ]

    agents = make_dimension("agent_id", "first_name", _AGENTS)
    for agent in agents:
        agent.update(
            last_name="TEST", pseudo_code=f"{agent['first_name']}{agent['source_id']}"
        )
        if agent["first_name"] == "DORA":
            agent.update(active_flag=0, middle_name="", end_date=datetime(2024, 3, 10))
    return {
        "feed_sources": make_sources(),
        "agents": agents,
        "support_areas": make_dimension(
            "support_area_id", "support_area_name", (*_AREAS, "LOGIN")
        ),
        "customer_types": make_dimension(
            "customer_type_id", "customer_type_name", _CUSTOMER_TYPES
        ),
    }


def _skewed_choice(rng: random.Random, hot_value: object, choices: Sequence) -> object:
    return hot_value if rng.random() < 0.35 else rng.choice(choices)


def _maybe_corrupt(rng: random.Random, value: object, *edge_cases: object) -> object:
    return rng.choice([None, *edge_cases]) if rng.random() < 0.08 else value


def _random_timestamp(rng: random.Random) -> datetime:
    days = _skewed_choice(
        rng, 0, [-1, 0, 1, -rng.randrange(12), -rng.randrange(80), 22, 30]
    )
    seconds = _skewed_choice(rng, 9000, range(0, 86400, 1800)) + rng.choice(
        [0, 0, 60, 121, -1]
    )
    return datetime(2024, 3, 10) + timedelta(days=days, seconds=seconds)


def _make_dirty_mart(rng: random.Random) -> list[dict]:
    source_names = {
        source["source_id"]: source["source_name"] for source in make_sources()
    } | {9: "LOST"}
    ticket_keys = [
        (source_id, ticket) for source_id in source_names for ticket in range(40)
    ]
    rows = []
    for mart_id in rng.sample(range(1, 9000), 900):
        source_id, ticket = _skewed_choice(rng, (CSV_SOURCE, 7), ticket_keys)
        active_flag = rng.choice([0, 1, 1, 1, 2])
        use_hot_key = rng.random() < 0.4
        business_fields = {
            "agent_id": 30 if use_hot_key else rng.randrange(10, 36),
            "interaction_date": _random_timestamp(rng),
            "support_area_id": 30 if use_hot_key else 10 * source_id + rng.randrange(3),
            "interaction_status": rng.choice(
                ["COMPLETED", "DROPPED", "TRANSFERRED", ""]
            ),
            "interaction_type": rng.choice(["CALL", "CHAT", " chat", 'a"b\\']),
            "customer_type_id": rng.choice([10, 21, 30, 31]),
            "handle_time": (
                60 if use_hot_key else rng.choice([-5, 0, 1, 61, 1800, 86400, 400_000])
            ),
            "work_time": rng.choice([0, 30, 2**31 - 1]),
            "first_contact_resolution": rng.choice([0, 1, 1, 2]),
            "query_status": rng.choice(_STATUSES),
            "solution_type": "GUIDE",
            "customer_rating": rng.choice([1, 2, 3, 4, 5, 5, 9]),
        }
        rows.append(
            version(
                mart_id,
                ticket,
                source_id=source_id,
                source_system_identifier=(
                    f"{source_names[source_id]} - {ticket}" if ticket else "a - b - c"
                ),
                source_hash_key=rng.choice("abc"),
                data_load_id=rng.randrange(1, 12),
                is_valid_data=rng.choice([0, 1, 1]),
                active_flag=active_flag,
                start_date=_random_timestamp(rng),
                end_date=OPEN_END if rng.random() < 0.6 else _random_timestamp(rng),
                **{
                    name: _maybe_corrupt(rng, value)
                    for name, value in business_fields.items()
                },
            )
        )
    return rows


def _make_dirty_fields(
    rng: random.Random, source_id: int, **field_choices: tuple
) -> dict[str, object]:
    """Generate field values with occasional nulls and edge cases.

    Each tuple in `field_choices` holds the field's typical value followed by its edge cases.
    """
    agent = f"{_skewed_choice(rng, 'BOT', _AGENTS)}{source_id}"
    choices = {
        "support_area": (rng.choice(_AREAS), "LOGN", "café ", "CAFE"),
        "agent": (agent, agent.lower(), f" {agent}", "ANNA", "ANNA1", "X" * 300),
        "contact_status": (
            rng.choice(["TRANSFERRED", "CUSTOMER DROPPED", "COMPLETED"]),
            "",
        ),
        "ticket_status": (rng.choice(_STATUSES), "NULL"),
        **field_choices,
    }
    return {name: _maybe_corrupt(rng, *values) for name, values in choices.items()}


def _make_dirty_lines(rng: random.Random) -> list[dict]:
    rows = []
    for day, file_number in enumerate(
        [1, 2, 3, 5, "006", 4, 7, 7, 9, 8, 5000, 10], start=1
    ):
        lines = []
        for _ in range(0 if file_number == 5000 else 30):
            fields = _make_dirty_fields(
                rng,
                CSV_SOURCE,
                contact_date=(
                    f"{_random_timestamp(rng):%m%d%Y%H%M%S}",
                    "02302024000000",
                    "0310202402",
                ),
                duration=(60, "12.7", " +3 ", "1e3", "2147483648", "-0.5"),
                rating=(rng.choice(list(csv_feed.RATINGS)), "good", "4"),
            )
            ticket = _maybe_corrupt(
                rng, _skewed_choice(rng, 7, range(-1, 60)), " 007", "x"
            )
            line = make_csv_line(ticket, **(fields if rng.random() < 0.6 else {}))
            malformed_lines = [
                "",
                line[:20],
                f"{line}|",
                line.replace('"', ""),
                "12",
                '"12"x',
            ]
            lines.append(rng.choice(malformed_lines) if rng.random() < 0.12 else line)
        uploaded_at = datetime(2024, 4, 1) + timedelta(days=2.5 * day)
        rows += make_ticket_file(file_number, *lines, uploaded_at=uploaded_at)
    rows += [{**row, "file_name": f"{row['file_name']}.tmp"} for row in rows[-5:]]
    return rng.sample(rows, len(rows))


def _make_dirty_docs(rng: random.Random) -> list[dict]:
    rows = []
    for write_seq in range(200):
        fields = _make_dirty_fields(
            rng,
            JSON_SOURCE,
            contact_date=(
                f"{_random_timestamp(rng):%d/%m/%Y %H:%M:%S}",
                "1/3/2024 00:00:00",
            ),
            duration=(60, "60", 24.5, -(2**31), True),
            rating=(rng.randrange(1, 11), 0, 11, "8"),
        )
        serial = _maybe_corrupt(rng, rng.randrange(120), "12", "x")
        doc = make_json_doc(
            serial,
            _maybe_corrupt(rng, _skewed_choice(rng, 7, range(60)), "#1"),
            **fields,
        )
        malformed_docs = [
            "",
            "null",
            f"[{doc}]",
            doc[:-1],
            f"{doc} {doc}",
            f"{doc},{doc}",
        ]
        doc = rng.choice(malformed_docs) if rng.random() < 0.1 else doc
        rows.append(
            {"write_seq": write_seq, "written_at": _random_timestamp(rng), "doc": doc}
        )
    return rows + rows[::7]


def _make_dirty_messages(rng: random.Random) -> list[dict]:
    rows, offset = [], 0
    for i in range(400):
        hours = i // 4 + rng.choice([0, 0, -3, 24])
        received_at = datetime(2024, 3, 9) + timedelta(hours=hours)
        sent_at = received_at - timedelta(seconds=rng.choice([-5, 0, 600, 601]))
        fields = _make_dirty_fields(
            rng,
            XML_SOURCE,
            contact_date=(
                f"{_random_timestamp(rng):%Y%m%d%H%M%S}",
                "20240310",
                "20240310240000",
            ),
            duration=("0:01:00", "0:00:00", "9999:59:59", "0:60:00", "60"),
            rating=(rng.randrange(1, 6), 0, " 5 "),
            stamp=(f"{sent_at:%Y/%m/%d %H:%M:%S}", "yesterday"),
        )
        serial = _maybe_corrupt(
            rng, i + rng.choice([0, 0, 0, -1, -30, 9]), "-4", "x", " "
        )
        ticket = _maybe_corrupt(rng, _skewed_choice(rng, 7, range(50)), "x")
        payload = make_xml_payload(
            serial, ticket, **(fields if rng.random() < 0.7 else {})
        )
        edge_cases = [
            None,
            "ping",
            payload[:-3],
            f"{payload}!",
            f'<?xml version="1.0"?>\n{payload}',
            payload.replace("GUIDE", "<![CDATA[<A>]]>&#66;"),
            payload.replace("SERIAL_NUMBER", "serial_number"),
            *[row["payload"] for row in rows[-40::10]],
        ]
        offset += rng.choice([1, 1, 1, 150])
        payload = rng.choice(edge_cases) if rng.random() < 0.2 else payload
        rows.append(
            {"msg_offset": offset, "received_at": received_at, "payload": payload}
        )
    return rows
