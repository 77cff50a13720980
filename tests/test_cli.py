"""The command line, run inside the tests' own session."""

from gridtally import cli
from tests.odd_tables import build_csv_zip
from tests.support import assert_same_rows


def test_list_describes_every_query(command, capsys):
    command("list")
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(cli.discover_queries())


def test_refresh_of_an_empty_coverage_table(command, odd_dir, database):
    place = f"--data {odd_dir} --database {database.name}"
    command(f"init-coverage {place} --empty")
    command(f"refresh {place} --accept-new-columns --compare lte lte_innen")
    history = database.table("coverage_history").read().filter("id = 'C'")
    expected = [(release, "new", "", "2024-01-01") for release in ("202404", "202407")]
    assert_same_rows(
        history.select("change_from", "change_type", "lte_innen", "url"), expected
    )


def test_queue_commands_share_their_tables(command, odd_dir, database):
    place = f"--data {odd_dir} --database {database.name} --run-at 2025-10-09T12:00"
    command(f"sync-queue {place}")
    entries = database.table("upload_queue").read().count()
    command(f"tidy-queue {place}")
    kept, removed = (
        database.table(n).read() for n in ("upload_queue", "upload_queue_removed")
    )
    assert kept.count() + removed.count() == entries > 0


def test_history_stream_follows_a_folder_of_zip_files(
    command, odd_dir, database, tmp_path
):
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips" / "202407_1_Brisk.zip").write_bytes(build_csv_zip("id,lte\nA,2"))
    folders = (
        f"--data {odd_dir} --zips {tmp_path}/zips --checkpoint {tmp_path}/progress"
    )
    for _ in range(2):
        command(f"stream history --database {database.name} {folders}")
    history = database.table("archive_history").read()
    assert_same_rows(
        history.select("partitioned", "id", "lte", "copies"), [(5, "A", 2.0, 1)]
    )
