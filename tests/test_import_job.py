"""Landing files on their way to the topic, on small made-up files."""

import os

import pytest

from eventlake.plans.import_job import ImportJob

FILES = {
    "day 1/lap_event.json": b'{"LapMs": 1}\n\n{"LapMs": 2}\r\n',
    "day 1/caf\xe9+1_event.json": "{\"Text\": \"caf\xe9\"}\nno json".encode("latin-1"),
    "day 2/data.json": b"\n",
}


def _drop(folder, name, content):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


def _lines(content):
    return content.removesuffix(b"\n").split(b"\n")


@pytest.fixture()
def landing(scratch):
    for name, content in FILES.items():
        _drop(f"{scratch}/landing", name, content)
    return f"{scratch}/landing"


def test_files_are_published_once_while_the_folder_is_watched(spark, scratch, landing):
    job = ImportJob(spark, f"{scratch}/lake")

    def published():
        return sorted((row.message_id.split("/landing/")[1], bytes(row.payload)) for row in job.messages().collect())

    query = job.stream(landing, trigger_seconds=1)
    try:
        query.processAllAvailable()
        first = published()
        assert [name for name, _ in first] == sorted(
            f"{name}:{at:012d}" for name, text in FILES.items() for at in range(1, len(_lines(text)) + 1)
        )
        assert dict(first)["day 1/lap_event.json:000000000003"] == b'{"LapMs": 2}'
        _drop(landing, "day 3/pit_event.json", b'{"Fuel": 1}\n')
        query.processAllAvailable()
    finally:
        query.stop()
    second = published()
    assert second == sorted([*first, ("day 3/pit_event.json:000000000001", b'{"Fuel": 1}')])
    types = {row.attributes[0].value if row.attributes else None for row in job.messages().collect()}
    assert types == {"lap", "caf\xe9+1", "pit", None}
    # Stopped after the messages of the last batch but before its commit: the batch is run again.
    commits = f"{job.checkpoint}/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{commits}/{name}")
    job.stream(landing, available_now=True).awaitTermination()
    assert published() == second
