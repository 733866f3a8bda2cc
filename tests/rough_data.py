"""Small synthetic tables for fuzz tests, rich in edge cases: nulls, ties, duplicates, type mismatches and failed runs.

Values are drawn from short lists to force collisions, and one hot key accounts for a third of the rows. The malformed
response bodies are also synthetic.
"""

import json
import random

from tests.support import timestamp_on_day, change_run, day, listing_run, make_page

HOT_ID = 7
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "￿",
    "🌱",
    "x,y",
    "line\nbreak",
    'say "hi"',
    "123",
    "true",
]
FLAGS = [None, True, False]
LISTS = [[], ["a"], ["a", "b"], ["b", "a"], ["a,b"], ["a", "a"], [""]]
TIMESTAMPS = [
    None,
    timestamp_on_day(-400),
    timestamp_on_day(15, microseconds=1),
    timestamp_on_day(90),
]
TIMESTAMPS += [
    timestamp_on_day(day_number, hours=hours)
    for day_number in (2, 5, 8, 15)
    for hours in (0, 7)
]
TIMESTAMP_STRINGS = [
    None,
    "2025-03-02T00:00:00Z",
    "2025-03-02T05:30:00+05:30",
    "2025-03-05T07:00:00.250Z",
    "2025-03-07T21:00:00-03:00",
]
ATTRIBUTE_NAMES = [
    "plan",
    "region",
    "Region",
    "seats",
    "annual_value",
    "is_reseller",
    "renewal_date",
]
ATTRIBUTE_NAMES += ["a.b", " c", "año"]
ATTRIBUTE_VALUES = [None, True, "true", 7, -1, 1.5, 12.0, "", "None"]
ATTRIBUTE_VALUES += [[], ["p", "O'Q", 'r"s'], {"z": 1, "a": [None, False]}]
STORED_VALUES = ["None", "True", "False", "true", "7", "-1", " 7", "1.5", "1.", ""]
STORED_VALUES += ["2025-02-28", "2025-02-30", "9" * 20, "[]"]


def generate_fuzz_tables(seed):
    """Return random rows for every input table, keyed by table name."""
    generator = _FuzzDataGenerator(seed)
    run_days = [2, 3, 4, 8, 9, 16]
    snapshot_days = [2, 5, 8, 9, 15, 16]
    return {
        "organizations": [generator.organization(stored=True) for _ in range(60)],
        "org_extra_fields": [generator.stored_attribute() for _ in range(300)],
        "org_memberships": [
            generator.membership() | {"id": key}
            for key in generator.sample(range(-2, 50), 35)
        ],
        "org_changes": [
            generator.change(3 * i, run_days[i // 70]) for i in generator.shuffled(420)
        ],
        "membership_snapshots": [
            generator.listing_row(i, snapshot_days[i // 80])
            for i in generator.shuffled(480)
        ],
        "membership_staging": [
            generator.membership() | {"record_no": i} for i in generator.shuffled(40)
        ],
        "org_pages": generator.landing(change_run, generator.delivered_organization),
        "membership_pages": generator.landing(
            listing_run, generator.delivered_membership
        ),
    }


class _FuzzDataGenerator(random.Random):
    def shuffled(self, count):
        return self.sample(range(count), count)

    def mostly(self, default, alternatives):
        return default if self.random() < 0.8 else self.choice(alternatives)

    def key(self):
        return (
            HOT_ID
            if self.random() < 1 / 3
            else self.mostly(self.randrange(-2, 50), [None, None, 0, 2**63 - 1])
        )

    def attributes(self):
        fields = {
            name: self.mostly(7, ATTRIBUTE_VALUES)
            for name in self.sample(ATTRIBUTE_NAMES, self.randrange(7))
        }
        return self.mostly(fields, [None, [], {}, [{"plan": 1}], '{"plan": 1}', 5])

    def stored_attribute(self):
        return {
            "id": self.key(),
            "nombre_atributo": self.choice(ATTRIBUTE_NAMES),
            "valor_atributo": self.choice(STORED_VALUES),
        }

    def organization(self, stored=False):
        list_choices = LISTS if stored else [None, *LISTS]
        domains = [
            self.choice(["d{}", " D{} "]).format(self.randrange(60))
            for _ in range(self.randrange(2))
        ]
        return {
            "id": self.key(),
            "name": self.mostly("a", TEXTS),
            "domain_names": self.mostly(domains if stored else [], list_choices),
            "created_at": self.mostly(timestamp_on_day(1), TIMESTAMPS),
            "updated_at": self.choice(TIMESTAMPS),
            "details": self.mostly(None, TEXTS),
            "notes": self.mostly("", TEXTS),
            "group_id": self.mostly(1, [None, 2, 3]),
            "shared_tickets": self.mostly(True, FLAGS),
            "shared_comments": self.mostly(False, FLAGS),
            "tags": self.mostly([], list_choices),
            "external_id": self.mostly(None, [*TEXTS, "d1"]),
            "url": self.mostly("u", TEXTS),
        }

    def change(self, record_no, run_day):
        edge_case_json = [None, "", '{"plan": ', '{ "seats" : 1.50 }']
        return self.organization() | {
            "record_no": record_no,
            "run_date": day(run_day),
            "fetched_at": timestamp_on_day(
                run_day, hours=7, microseconds=self.choice([0, 1, 500_000])
            ),
            "updated_at": self.mostly(
                self.choice(TIMESTAMPS),
                [timestamp_on_day(3, minutes=self.randrange(300))],
            ),
            "organization_fields": self.mostly(
                json.dumps(self.attributes()), edge_case_json
            ),
        }

    def membership(self):
        return {
            "id": self.key(),
            "user_id": self.choice([None, *range(12)]),
            "organization_id": self.key(),
            "is_default": self.choice(FLAGS),
            "created_at": self.mostly(timestamp_on_day(1), TIMESTAMPS),
            "updated_at": self.mostly(timestamp_on_day(2), TIMESTAMPS),
            "organization_name": self.mostly("a", TEXTS),
            "view_tickets": self.mostly(True, FLAGS),
            "url": self.mostly("u", TEXTS),
        }

    def listing_row(self, record_no, snapshot_day):
        null_id_override = {"id": None} if snapshot_day == 9 else {}
        return (
            self.membership()
            | {"record_no": record_no, "snapshot_date": day(snapshot_day)}
            | null_id_override
        )

    def delivered(self, record, integer_fields):
        """Convert a typed row to a raw API record that may be malformed or have mistyped, missing or extra fields."""
        record = record | {
            name: self.mostly(TIMESTAMP_STRINGS[1], TIMESTAMP_STRINGS)
            for name in ("created_at", "updated_at")
        }
        for name in integer_fields:
            number = self.randrange(50)
            numeric_strings = [f"{number}", f" {number} ", f"+{number}", f"{number}.5"]
            record[name] = self.mostly(
                record[name],
                [*numeric_strings, number + 0.9, -0.5, True, "", "x", 1e30, 2**63],
            )
        mistyped_field = self.choice(
            [name for name in record if not name.endswith("_at")]
        )
        record[mistyped_field] = self.mostly(
            record[mistyped_field], [5, "true", False, [1], {"a": "b"}]
        )
        record = {name: value for name, value in record.items() if self.random() < 0.95}
        if self.random() < 0.97:
            return record | self.mostly({}, [{"Name": "other"}, {"locale": None}])
        return self.choice([None, 3, {}, [], "x"])

    def delivered_organization(self):
        return self.delivered(
            self.organization() | {"organization_fields": self.attributes()},
            ["id", "group_id"],
        )

    def delivered_membership(self):
        record = self.membership()
        record["default"] = record.pop("is_default")
        return self.delivered(record, ["id", "user_id", "organization_id"])

    def landing(self, make_slice, make_record):
        def make_run(run_day, transform=lambda record: record):
            record_lists = [
                [transform(make_record()) for _ in range(self.randrange(12))]
                for _ in range(7)
            ]
            return make_slice(run_day, *record_lists[:4]) + make_slice(
                run_day, *record_lists[4:], first_page=100
            )

        def make_corrupt_run(run_day, **page_overrides):
            pages = make_run(run_day)
            pages[1] |= page_overrides
            return pages

        def drop_ticket_flags(record):
            if not isinstance(record, dict):
                return record
            return {
                name: value for name, value in record.items() if "tickets" not in name
            }

        pagination_loop_body = json.dumps(
            {"next_page": "page/33000", "end_of_stream": False}
        )
        pages = [
            *make_run(20),
            *make_corrupt_run(21, http_status=429),
            *make_run(22),
            *make_corrupt_run(
                23, body='{"next_page": "page/23002", "end_of_stream": fal'
            ),
            *make_slice(24, []),
            *make_run(25)[1:],
            *make_run(26)[:-1],
            *make_run(27),
            *make_slice(
                27, [{"id": None, "updated_at": "2025-13-41T25:61:00Z"}], first_page=200
            ),
            *make_run(28, drop_ticket_flags),
            *make_corrupt_run(29, body='{"next_page": 5}'),
            *make_corrupt_run(30, http_status=None, body=None),
            *make_run(31),
            make_page(31500, "<html>busy</html>", 31, url="page/31001", status=503),
            *make_run(32),
            *make_corrupt_run(33, body=pagination_loop_body),
        ]
        pages_with_duplicates = pages + self.sample(pages, 20)
        return self.sample(pages_with_duplicates, len(pages_with_duplicates))
