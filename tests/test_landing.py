from urllib.parse import quote

from hazecast.sources.landing import read_archive_files, read_poll_files

CITY = "O'Hare/North, 100% Café "


def save(root, files):
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
    return str(root)


def partition_folder_name(city):
    return "city_name=" + "".join(
        char if char.isalnum() else quote(char, safe="") for char in city
    )


def test_read_poll_files_merges_weather_and_pollution_into_one_row(spark, tmp_path):
    files = {
        f"{partition_folder_name(CITY)}/1.weather.json": '{\n"dt": 1\n}',
        f"{partition_folder_name(CITY)}/1.pollution.json": "{}",
        "city_name=007/2.weather.json": "<html>",
        "city_name=007/notes.txt": "ignored",
    }
    polls = (
        read_poll_files(spark, save(tmp_path, files))
        .filter("polled_at IS NOT NULL")
        .drop("polled_at")
    )
    assert sorted(map(tuple, polls.collect())) == [
        (1, CITY, '{\n"dt": 1\n}', "{}"),
        (2, "007", "<html>", None),
    ]


def test_read_archive_files_parses_request_id_from_path(spark, tmp_path):
    files = {
        "city_name=A/request_id=7/88.json": "{}",
        "city_name=A/request_id=none/89.json": "[]",
    }
    archive = (
        read_archive_files(spark, save(tmp_path, files))
        .filter("fetched_at IS NOT NULL")
        .drop("fetched_at")
    )
    assert sorted(map(tuple, archive.collect())) == [
        (88, 7, "A", "{}"),
        (89, None, "A", "[]"),
    ]
