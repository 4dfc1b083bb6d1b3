"""Player ids in raw payloads replaced by stable pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import decode_latin1

PLAYER_ID = "plr_[0-9]+"


def player_ids(payload: Column) -> Column:
    """All player ids in the bytes of a payload, in order and with repeats, wherever they stand."""
    return F.regexp_extract_all(decode_latin1(payload), F.lit(PLAYER_ID), F.lit(0))


def pseudonymised(payload: Column, salt: str) -> Column:
    """The payload with each player id replaced by ``anon_`` and 16 digits of its salted SHA-256.

    ISO-8859-1 gives every byte a character of its own, so all other bytes,
    valid text or not, come back as they were.
    """
    between = F.split(decode_latin1(payload), PLAYER_ID, -1)
    pseudonyms = F.transform(
        player_ids(payload), lambda found: F.concat(F.lit("anon_"), F.substring(F.sha2(F.concat(F.lit(salt), found), 256), 1, 16))
    )
    # There is one piece of text more than there are ids.
    text = F.array_join(F.zip_with(between, pseudonyms, lambda part, name: F.concat(part, F.coalesce(name, F.lit("")))), "")
    return F.encode(text, "ISO-8859-1")
