"""Small input tables covering many edge cases. All data, including corrupt text, is synthetic."""

import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from orbitmart.sources.feeds import DUST, PLAN, TELEMETRY

BASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 30),
    datetime(2005, 2, 20, 23, 50),
    datetime(2008, 2, 29, 12),
    datetime(2009, 12, 31, 23, 59),
    datetime(2012, 1, 2),
    datetime(2012, 12, 31, 23),
    datetime(2015, 6, 1, 6),
]
TIME_STEPS_SECONDS = [
    0,
    0,
    0,
    1e-6,
    3e-6,
    0.034,
    0.5,
    1,
    10,
    10,
    60,
    60,
    300,
    600,
    1800,
    3600,
    86400,
]
INVALID_TIMESTAMPS = [
    *(None, "", "TBD", "2005-02-29 00:00:00", "2005-366T00:00:00", "2008-000T00:00:00"),
    *(
        "2005-01-01 24:00:00",
        "2005-01-01 00:00:60",
        "2005-01-01",
        "1899-12-31 23:59:59",
    ),
    *(
        "2005-01-01T00:00:00+15:00",
        "2005-01-01T00:00:00.1234567",
        "2005-01-01T00:00:00\n",
    ),
]
EDGE_CASE_DURATIONS = [None, "", "000T24:00:00", "999T23:59:59"]
EDGE_CASE_NUMBERS = [
    *(
        None,
        None,
        "",
        " ",
        "N/A",
        "1,000",
        "1e",
        "1E100",
        "NaN",
        "1d",
        "\t1",
        "1\n",
        "٣",
        ".",
    ),
    *(
        "0",
        "-0.0005",
        ".5",
        "5.",
        "+7",
        "007",
        " 2 ",
        "1e2",
        "0E99",
        "1E-99",
        "999.95",
        "1E12",
    ),
    *("0." + "0" * 27 + "1", "0." + "0" * 28 + "1", "2147483648", "9" * 19),
]
LABELS = [
    None,
    "",
    " ",
    "A",
    "A",
    "A",
    "a",
    "A ",
    "é",
    "é",
    "\U0001f6f0",
    "Ａ",
    'x,"y"',
]
WORDS = """
    the of a by plume plumes Plume sampling samples step step ring rings scan it's fly-by 3.75
    relational agreed skies on is résumé résumé Орбита 観測 CO₂ x ab \U0001d4b3\U0001d4b4 ---
""".split()
STOP_WORDS = ["the", "of", "a", "by", "on", "it"]


def make_edge_case_tables(seed):
    return _TableGenerator(seed).tables()


def write_tables(folder, tables):
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet", row_group_size=100)
    return str(folder)


def make_feed_table(feed, rows):
    """Build an Arrow table with all of the feed's columns from a list of row dictionaries."""
    return pa.Table.from_pylist(
        rows, pa.schema([(name, pa.string()) for name in feed.columns])
    )


def csv_record(values):
    def format_field(value):
        if value is None:
            return ""
        needs_quotes = value == "" or any(char in value for char in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


class _TableGenerator(random.Random):
    def mostly(self, typical_value, edge_cases, share=0.9):
        return typical_value if self.random() < share else self.choice(edge_cases)

    def moment(self):
        return self.choice(BASE_TIMESTAMPS) + timedelta(
            seconds=sum(self.choices(TIME_STEPS_SECONDS, k=3))
        )

    def time(self):
        timestamp = self.moment()
        time_format = self.choice(
            ["%Y-%m-%d %H:%M:%S", "%Y-%m-%dT%H:%M:%S", "%Y-%jT%H:%M:%S"]
        )
        fraction = f".{timestamp.microsecond:06d}".rstrip("0").rstrip(".")
        offset = self.mostly("", ["Z", "+00:30", "-14:59", "+01:00", " "], 0.7)
        padding = self.mostly("", ["  "])
        return self.mostly(
            f"{padding}{timestamp:{time_format}}{fraction}{offset}", INVALID_TIMESTAMPS
        )

    def number(self, *typical_values, share=0.9):
        return self.mostly(self.choice(typical_values), EDGE_CASE_NUMBERS, share)

    def text(self, max_words):
        words = self.choices(WORDS, k=self.randint(0, max_words))
        return self.mostly(
            self.choice([" ", " ", ", ", "\n", '"\r\n', "\r"]).join(words), [None]
        )

    def with_copies(self, rows):
        rows = (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def activity(self):
        durations = [
            "000T00:00:00",
            "000T00:00:01",
            "000T00:10:00",
            " 001T00:00:00 ",
            "000T00:30:00",
        ]
        long_titles = [
            "é" * 500,
            "\U0001f6f0" * 500 + "  ",
            "x" * 501,
            "x" * 500 + "\t",
            " " * 600,
        ]
        return {
            "start_time_utc": self.time(),
            "duration": self.mostly(self.choice(durations), EDGE_CASE_DURATIONS),
            "date": self.mostly(
                f"{self.moment():%d-%b-%y}", [None, "", "31-Feb-05", " 20-FEB-05"]
            ),
            "team": self.choice(LABELS),
            "spass_type": self.choice(LABELS),
            "target": self.mostly(
                "Enceladus", [" enceladus", "ENCELADUS", "Titan", *LABELS], 0.5
            ),
            "request_name": self.mostly(f"R{self.randint(0, 30)}", LABELS, 0.5),
            "library_definition": self.choice(LABELS),
            "title": self.mostly(self.text(3), long_titles),
            "description": self.text(12),
        }

    def reading(self):
        reading = {
            "sclk": self.time(),
            "target": self.mostly(
                "ENCELADUS", ["ENCELADUS ", "TITAN", "TITAN", "", None], 0.6
            ),
            "alt_t": self.number(
                "-5.1254", "-5.1245", "-5.125", "25", "300.5", "1.2E3", "4000"
            ),
            "source": self.choice(["open", "closed", None]),
            "data_reliability": self.number("0", "1", "10", "2", share=0.7),
            "mass_per_charge": self.number("18", "18.000", "44"),
            "c1counts": self.mostly(
                self.number("0", "4", "5", "6", "10"), ["900", "-3", "70000"]
            ),
            **{f"sc_vel_t_{axis}": self.number("3", "-4.5") for axis in "xyz"},
        }
        return self.mostly(
            reading, [{}, {name: name for name in TELEMETRY.columns}], 0.97
        )

    def impact(self):
        typical_values = ("1.005", "-4.625", "59.995")
        impact = {
            name: self.number(*typical_values, share=0.96) for name in DUST.columns
        }
        for name in ("qp_amplitude", "qi_amplitude", "qt_amplitude", "qc_amplitude"):
            impact[name] = self.number(f"{self.randint(1, 4)}E-{self.randint(11, 14)}")
        return impact | {
            "event_id": self.number(str(self.randint(1, 150))),
            "impact_event_time": self.time(),
            "counter_number": self.mostly(
                self.number("1", " 1 ", "2", "** "), ["**"], 0.97
            ),
            "particle_mass": self.number(f"{self.uniform(0.01, 99):.3f}", "0.05"),
        }

    def content(self, feed, make_row):
        rows = [make_row() for _ in range(self.randint(0, 6))]
        records = [csv_record(map(row.get, feed.columns)) for row in rows]
        malformed_records = [
            "",
            "a,b",
            '"open',
            'a"b',
            '"a"b',
            "a\rb",
            "," * len(feed.columns),
        ]
        if self.random() < 0.25:
            records.insert(
                self.randint(0, len(records)), self.choice(malformed_records)
            )
        header = self.mostly(
            ",".join(feed.columns), ["", "other", '"two\nlines",x'], 0.7
        )
        line_ending = self.choice(["\n", "\r\n"])
        final_line_ending = self.mostly(line_ending, ["", "", "\r"])
        return self.mostly(
            line_ending.join([header, *records]) + final_line_ending, [None, ""]
        )

    def file(self, file_id):
        feed, make_row = self.choice(
            [(PLAN, lambda: self.mostly(self.activity(), self.plan, 0.7))]
            + [(TELEMETRY, self.reading), (DUST, self.impact)]
        )
        return {
            "file_id": file_id,
            "feed": self.mostly(feed.name, ["CDA", "other"]),
            "file_name": "same name.csv",
            "received_at": self.choice(BASE_TIMESTAMPS).replace(tzinfo=UTC),
            "content": self.content(feed, make_row),
        }

    def event(self, event_id):
        foreign_keys = ("event_type_id", "spass_type_id", "target_id", "team_id")
        return {
            "id": event_id,
            "time_stamp": self.moment().replace(tzinfo=UTC),
            "title": self.text(3),
            "description": self.mostly(
                self.text(25), [" ", "\t", "copied", "Copied"], 0.8
            ),
            **{key: self.mostly(self.randint(0, 9), [None]) for key in foreign_keys},
            "request_id": self.mostly(self.randint(0, 150), [None, 1], 0.7),
        }

    def dimension(self):
        labels = ["Enceladus", None, None, "", "A", "a", "é", "R1"]
        return pa.table(
            {"id": self.sample(range(9), len(labels)), "description": labels}
        )

    def search(self, search_id):
        typos = [
            "plum",
            "rnig",
            "q",
            "zz",
            "sampleing scn",
            "орбит",
            "unheardof",
            "step by step",
        ]
        return {
            "search_id": search_id,
            "terms": self.mostly(self.text(3), typos, 0.7),
            "match_mode": self.mostly(
                self.choice(["all", "any", "phrase"]), [None, "ALL"]
            ),
        }

    def tables(self):
        self.plan = [self.activity() for _ in range(200)]
        dimensions = ("event_types", "spass_types", "targets", "teams", "requests")
        return {
            "master_plan": make_feed_table(PLAN, self.with_copies(self.plan)),
            "inms": make_feed_table(
                TELEMETRY, self.with_copies([self.reading() for _ in range(700)])
            ),
            "cda": make_feed_table(
                DUST, self.with_copies([self.impact() for _ in range(400)])
            ),
            "feed_files": pa.Table.from_pylist(
                [self.file(file_id) for file_id in range(120)]
            ),
            "stored_events": pa.Table.from_pylist(
                [self.event(event_id) for event_id in range(-30, 600, 3)]
            ),
            **{f"stored_{name}": self.dimension() for name in dimensions},
            "saved_searches": pa.Table.from_pylist(
                [self.search(search_id) for search_id in range(80)]
            ),
            "stop_words": pa.table({"word": STOP_WORDS}),
        }
