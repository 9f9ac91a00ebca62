"""Compare feed parsers with Python reference implementations. All corrupted inputs are synthetic."""

from __future__ import annotations

import csv
import hashlib
import random
import re

import pytest
from deskmart.functions import text
from deskmart.plans import staging
from tests import made_up

SPECIAL_STRINGS = [
    *map(chr, (0, 0x7F, 0x85, 0x2028, 0xFFFF)),
    "é",
    "😀",
    "\\",
    "$1",
    "#",
    " ",
    "\t",
]
FLAT_VARIANTS = [
    f'<?xml version="1.0" encoding="UTF-8"?>\n{made_up.make_xml_payload(1, 2)}\r\n',
    made_up.make_xml_payload(1, 2, solution="two\nlines &").replace("><", ">\r\n\t<"),
    "<RECORD><NOTE>x</NOTE><SUPPORT_IDENTIFIER/><SERIAL_NUMBER>3</SERIAL_NUMBER></RECORD>",
]


def parse_id(raw_id):
    is_valid = (
        raw_id
        and re.fullmatch(r" *[+-]?[0-9]+ *", raw_id)
        and -(2**63) <= int(raw_id) < 2**63
    )
    return int(raw_id) if is_valid else None


def corrupt_text(rng, payload, fragments):
    for _ in range(rng.randrange(3)):
        boundaries = [match.end() for match in re.finditer('[>|"]', payload)]
        pos = rng.choice([0, *boundaries, rng.randrange(len(payload) + 1)])
        payload = (
            payload[:pos]
            + rng.choice(fragments)
            + payload[pos + rng.choice([0, 0, 0, 1]) :]
        )
    return payload


def test_source_hash_uses_normalized_values(spark, tmp_path):
    lines = made_up.make_ticket_file(
        1, '" 007"|LOGIN|ANNA3||DONE|||12.9|x|||"a""b"|good'
    )
    location = made_up.warehouse(tmp_path, ticket_lines=lines)
    (row,) = staging.csv_ticket_conform(spark, location).collect()
    hash_input = (
        '7||LOGIN||ANNA3||NULL||DONE||NULL||NULL||12||NULL||NULL||NULL||a"b||NULL'
    )
    assert row.source_hash_key == hashlib.md5(hash_input.encode()).hexdigest()
    assert (row.source_system_identifier, row.is_valid_data) == ("ORV&TEL - 7", 0)
    assert (row.support_area_id, row.agent_id) == (34, 31)
