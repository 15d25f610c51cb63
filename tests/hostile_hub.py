"""Generate small hub tables with edge cases: nulls, ties, duplicates, orphaned foreign keys, cycles and malformed input.

All data is synthetic. Values are drawn from small pools so that collisions are frequent.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.workbook_files import HEADERS, build_workbook

TEXTS = [
    None,
    "",
    " ",
    "NULL",
    "null",
    "a",
    "A",
    " a ",
    "é",
    "é",
    "ß",
    "İ",
    "～",
    "📦",
    "it's",
    '"q"',
    "a,b",
]
TEXTS += ["a\\", "x\ny", "x\r\ny", "x\r", "\ty", "{amount}", "#1", "[1]", "true", "12"]
ORDER_NUMBERS = (
    [f"PO-{n}" for n in range(40)]
    + ["PO-1"] * 15
    + ["", " ", "po-1", "PO-1 ", "PO-1\n", "NULL", "～", "📦"]
)
PARTNER_NUMBERS = [f"S{n}" for n in range(10)] + [
    None,
    "",
    "s1",
    "S1 ",
    "S1234567890123",
]
STATUSES = [
    None,
    "",
    "open",
    "open",
    "confirmed",
    "delivered",
    "delivered",
    " OPEN ",
    "Öffen\t",
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        "0.00 0.01 -0.01 0.50 -100.00 9.99 10.00 840.34 500000.00 9999999.99".split(),
    ),
]
DATES = [
    None,
    date(2024, 4, 1),
    date(2024, 4, 2),
    *(date(2024, 3, 1) + timedelta(n) for n in (0, 1, 7, 8, 14, 15, 30)),
]
DATE_STRINGS = ["01.03.2024"] * 6 + [
    "29.02.2024",
    "02.01.2023",
    "30.02.2024",
    "1.3.2024",
    "01.03.2024 ",
    "",
    None,
    20240301,
]
OBJECTS = [None, "sys.file_upload", "", *(f"t{n}" for n in range(14))]
# Reference times and cutoffs used by the jobs, plus a time in the daylight saving gap.
BOUNDARY_TIMESTAMPS = [
    datetime(2024, *parts)
    for parts in (
        (1, 5),
        (3, 1),
        (3, 10, 2, 30),
        (4, 1),
        (4, 2),
        (5, 1),
        (6, 1),
        (6, 20),
        (7, 1),
    )
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _HubDataGenerator(seed).tables()


class _HubDataGenerator(random.Random):
    def tables(self) -> dict[str, list[dict]]:
        events = [self.event(n) for n in range(260)]
        return {
            "staged_orders": [
                self.staged_order(n) for n in self.sample(range(-50, 5000), 900)
            ],
            "purchase_orders": [
                self.order(order_no)
                for order_no in sorted(set(ORDER_NUMBERS))
                if self.random() < 0.6
            ],
            "partners": [self.partner(n) for n in range(14)],
            "master_codes": self.codes(),
            "web_requests": [self.request(n) for n in range(160)],
            "request_events": events + self.sample(events, 60),
            "file_uploads": [self.upload(n) for n in range(40)],
            "flows": [self.flow(n) for n in range(30)],
            "flow_steps": [self.step(n) for n in range(90)],
            "endpoints": [self.endpoint(n) for n in range(24)],
            "step_runs": [self.step_run(n) for n in range(200)],
            "step_notes": [self.note(n) for n in range(900)],
        }

    def pick(self, *values):
        return self.choice(values)

    def link(self, id_count: int) -> int | None:
        return None if self.random() < 0.12 else self.randrange(id_count)

    def flag(self, probability: float) -> int:
        return int(self.random() < probability)

    def time(self) -> datetime:
        return self.choice(BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=self.pick(0, 0, 1, -1, 0.5, -0.000001, -3600, -3601, -300, 601)
        )

    def some(self, fields: dict) -> dict:
        return {name: value for name, value in fields.items() if self.random() < 0.9}

    def damaged(self, value) -> str | None:
        text = json.dumps(
            value, indent=self.pick(None, None, 1), ensure_ascii=self.pick(True, False)
        )
        return (
            self.pick(None, "", text[:-1], text + "x", text + text, "null", "7", '"a"')
            if self.flag(0.15)
            else text
        )

    def staged_order(self, stage_id: int) -> dict:
        fields = {
            "weight": self.pick(1.5, "2", "-0.25", "1,5", "", None, True, " 1"),
            "pallets": self.pick(3, "007", -1, 2.5, "1234567890", "", None),
            "fragile": self.pick(True, False, 1, "0", "TRUE", "yes", None),
            "pickup": self.choice(DATE_STRINGS),
            "seal": self.pick("AAE=", "/w==", "AAEC", "AAE", "AA E=", "====", "", None),
        }
        return {
            "stage_id": stage_id,
            "flow_run_id": self.pick(1, 1, self.randrange(120)),
            "loaded_on": self.time(),
            "modified_on": self.pick(None, self.time(), self.time(), self.time()),
            "order_no": self.pick(
                None, f"N-{stage_id}", *self.sample(ORDER_NUMBERS, 8)
            ),
            "external_ref": self.pick(None, None, "", "X1", f"X{self.randrange(60)}"),
            "partner_no": self.choice(PARTNER_NUMBERS),
            "country": self.pick(
                None, "", "Aland", "Aland", "aland", "Twin", "Borea", "North"
            ),
            "order_date": self.choice(DATES),
            "delivery_date": self.choice(DATES),
            "quantity": self.pick(None, 0, -1, 1, 7, 12),
            "amount": self.choice(AMOUNTS),
            "currency": self.pick(None, "", "", "EUR", " "),
            "status": self.choice(STATUSES),
            "tags": self.pick(None, "", "a", "a,,b", "a,b,c"),
            "author": self.choice(TEXTS),
            "remark": self.pick(*TEXTS, "📦," * 20_000 if stage_id % 10 == 0 else "b"),
            "custom_fields": self.damaged(
                self.pick(self.some(fields), self.some(fields), [fields])
            ),
        }

    def order(self, order_no: str) -> dict:
        return {
            "order_no": order_no,
            "external_ref": self.pick(
                None, "", "X1", f"X{self.randrange(60)}", f"X{self.randrange(200)}"
            ),
            "partner_id": self.pick(1, self.link(16)),
            "order_date": self.choice(DATES),
            "quantity": self.pick(None, 2, 3),
            "amount": self.pick(*AMOUNTS, Decimal("9999999999999999.99")),
            "status": self.choice(STATUSES),
            "tags": self.choice(TEXTS),
            "internal_note": self.choice(TEXTS),
            "modified_on": self.time(),
            "flow_run_id": self.link(70),
            "step_run_id": self.link(220),
        }

    def partner(self, partner_id: int) -> dict:
        return {
            "partner_id": partner_id,
            "partner_no": (
                f"S{partner_id}" if partner_id < 8 else self.choice(PARTNER_NUMBERS)
            ),
            "partner_name": self.choice(TEXTS),
            "country_id": self.pick(None, 11, 11, 12, 14, 2, 99),
            "email": self.pick(None, "", "Some.One7@mail.example"),
            "phone": self.pick(None, "+999 (1) 234-5678"),
            "credit_limit": self.choice(AMOUNTS),
            "is_active": self.pick(None, True, True, False),
            "categories": self.pick(None, [], [None], self.sample(TEXTS, 3)),
            "modified_on": self.time(),
        }

    def codes(self) -> list[dict]:
        milestones = (
            "Approved Confirmed Packed Shipped Received Invoiced Paid Archived".split()
        )
        rows = [(3, "region", "R3", "East", None), (2, "region", "R2", "North", None)]
        rows += [
            (11, "country", "A", "Aland", 2),
            (12, "country", "T", "Twin", None),
            (13, "country", "U", "Twin", 3),
        ]
        rows += [
            (14, "country", "B", "Borea", 77),
            *(
                (20 + n, "milestone", name, name, None)
                for n, name in enumerate(milestones)
            ),
        ]
        return [
            dict(
                zip(
                    ("code_id", "code_kind", "short_code", "code_name", "parent_id"),
                    row,
                )
            )
            for row in rows
        ]

    def record(self):
        line = {
            "Article": self.pick("A", 1, None),
            "Quantity": self.pick(1, "02", -1, 1.5),
            "Price": self.pick(1.005, "x", None),
        }
        record = {
            "Number": self.pick(None, 7, *self.sample(sorted(set(ORDER_NUMBERS)), 12)),
            "Date": self.choice(DATE_STRINGS),
            "PartnerNo": self.pick(5, *PARTNER_NUMBERS, *PARTNER_NUMBERS[:8]),
            "Amount": self.pick(
                1,
                1,
                0,
                2.5,
                1.005,
                12345678.9,
                "3.50",
                -0.001,
                "-0.0",
                "1e3",
                10**12,
                True,
                None,
                "",
            ),
            "Quantity": self.pick(1, 0, 10000, 10001, 1.0, "1", None),
            "Status": self.pick(3, *STATUSES),
            "Tags": self.pick(
                [],
                self.sample(TEXTS, 2),
                self.sample(TEXTS, 6),
                [1, None, [2, "a"]],
                "a",
                None,
                {"a": 1},
            ),
            "Site": self.pick({"Name": self.choice(TEXTS), "Gate": 1}, "x", None, [1]),
            "Lines": self.pick(
                [self.some(line), None, self.some(line)],
                [line],
                [],
                [[line]],
                line,
                None,
            ),
            "Paid": self.choice(DATE_STRINGS),
            "Packed": self.choice(DATE_STRINGS),
            "amount": -5,
        }
        fragments = [self.some(record), {"Status": None, "Quantity": 2}]
        edge_case = self.pick(
            None,
            3,
            "a",
            {},
            fragments,
            {"Status": "first", "0": fragments[0], "1": fragments[1], "Quantity": 9},
        )
        return edge_case if self.flag(0.1) else self.some(record)

    def request(self, request_id: int) -> dict:
        records = [self.record() for _ in range(self.pick(0, 1, 1, 2, 3, 6))]
        payloads = [{"Orders": records}] * 4 + [
            records,
            self.record(),
            {"Orders": self.record()},
            {"orders": records},
        ]
        query_params = [
            f"partner={self.pick('S1', 'S1', 'S2', 'S3', '', 'S%31')}",
            f"status={self.pick('open', '', 'x=y')}",
        ]
        query_params += [
            f"{name}={self.pick(0, 1, 2, '03', '', 999999999, 1, 2, 10**9, -1)}"
            for name in ("limit", "offset", "limit")
        ]
        response = {
            "status": self.pick("ok", "partial", "OK", None, 1),
            "messages": self.pick([], ["a", 1, None, {"b": "📦"}], "m", None),
            "paging": self.pick({"offset": 5}, {"limit": None}, {}, [1], None),
            "ticket": self.choice(TEXTS),
        }
        return {
            "request_id": request_id,
            "created_on": self.time(),
            "service_id": self.link(12),
            "flow_run_id": self.link(140),
            "url": "https://hub.example/a&partner=S2"
            + self.pick("", *"????????")
            + "&".join(self.sample(query_params, self.randint(2, 5))),
            "url_path": self.pick(
                "orders", "//Orders", "orders/", "", "/", "ÖRDERS", "x"
            ),
            "http_method": self.pick("POST", "PUT", "GET", "GET", "get"),
            "http_headers": "{}",
            "content_type": self.pick(
                None,
                "application/json; charset=utf-8",
                "APPLICATION/JSON",
                *["application/json"] * 20,
            ),
            "http_body": self.damaged(self.choice(payloads)),
            "response_body": self.damaged(
                self.pick(self.some(self.some(response)), self.some(response), {}, [])
            ),
        }

    def event(self, event_id: int) -> dict:
        event_time = self.time()
        return {
            "event_id": event_id,
            "request_id": self.randrange(170),
            "event_time": event_time,
            "arrived_on": event_time
            + timedelta(seconds=self.pick(0, 600, 600.5, 10**6)),
            "status": self.pick(10, 20, 70, 70, 90, 99),
            "response_code": self.pick(None, 200, 500),
            "error_message": self.choice(TEXTS),
        }

    def upload(self, upload_id: int) -> dict:
        def generate_cell(header: str):
            values_by_header = {
                "Activity_Id": (
                    f"A{self.randrange(25)}",
                    f"A{self.randrange(25)}",
                    17,
                    " ",
                ),
                "Start": (None, "", 45000, 45000.75, "29.02.2024"),
                "Hours": (None, 1.5, 1e-07, "-2.25"),
                "Status": (None, "planned", "done"),
            }
            return (
                self.pick(None, "1,5", "Done")
                if self.flag(0.03)
                else self.choice(
                    values_by_header.get(header, (None, 1.10, " PO-1", "<&>"))
                )
            )

        headers = self.sample([*HEADERS, "Hours", "Note"], self.pick(7, 7, 7, 5))
        rows = [
            headers,
            *(
                [generate_cell(header) for header in headers] if self.flag(0.9) else []
                for _ in range(self.randrange(5))
            ),
        ]
        content = build_workbook(
            {"Cover": [["x"]], self.pick(*["Activities"] * 12, "activities"): rows},
            shared=self.pick(True, False),
        )
        return {
            "upload_id": upload_id,
            "created_on": self.time(),
            "endpoint_id": self.link(28),
            "flow_run_id": self.link(70),
            "file_name": self.pick(
                "a.xlsx",
                "Ä b.XLSX",
                "_c.CsV",
                ".d",
                "e:[1]*%20.gz",
                "../../f.csv",
                "",
                "g" * 300,
            ),
            "file_content": (
                self.pick(None, b"", b"a;b", content[:200])
                if self.flag(0.15)
                else content
            ),
        }

    def flow(self, flow_id: int) -> dict:
        versions = [
            None,
            "",
            "1",
            "1.0",
            "1.0.0",
            "1.0.0",
            "01.0.0",
            "1.10",
            "1.9.0",
            "2.0.0-a",
            "2-b",
            "v3",
            "1.2.3.4",
            "9\n",
        ]
        return {
            "flow_id": flow_id,
            "flow_name": self.pick("Größe #1", "a_B", "İ"),
            "flow_alias": self.pick(
                "hot", f"f{self.randrange(14)}", f"f{self.randrange(14)}"
            ),
            "flow_version": self.choice(versions),
            "created_on": self.time(),
        }

    def step(self, step_id: int) -> dict:
        cyclic_parents = {0: 0, 1: 2, 2: 1}
        return {
            "step_id": step_id,
            "flow_id": self.pick(self.randrange(5), self.randrange(34)),
            "parent_step_id": cyclic_parents.get(
                step_id, self.pick(None, step_id - 1, step_id - 1, self.randrange(100))
            ),
            "step_sequence": self.pick(None, -1, 1, 1, 10),
            "step_name": f"Step {step_id % 7}",
            "step_type": self.pick(*"ETTLGe"),
            "step_kind": self.pick("json_import", "sql", "group"),
            "from_object": self.pick(self.choice(OBJECTS), f"c{step_id}"),
            "from_name": self.choice(TEXTS),
            "to_object": self.pick(self.choice(OBJECTS), f"c{step_id + 1}"),
            "to_name": self.choice(TEXTS),
            "disabled_flag": self.flag(0.1),
            "stop_on_error_flag": self.flag(0.5),
        }

    def endpoint(self, endpoint_id: int) -> dict:
        return {
            "endpoint_id": endpoint_id,
            "flow_id": self.pick(self.randrange(5), self.randrange(34)),
            "endpoint_kind": self.pick("IN", "OUT", "UPLOAD", "in"),
            "endpoint_name": self.pick("", "Point"),
            "service_id": self.link(11),
            "local_url": self.pick(None, "", "api", "api"),
            "service_version": self.pick(None, "", "1.0"),
            "route": self.pick(None, "", "orders", "/ORDERS", "örders", "📦", "～"),
            "subfolder": self.pick(None, "", "in", "a/b", ".."),
            "enabled_flag": self.flag(0.9),
        }

    def step_run(self, step_run_id: int) -> dict:
        flow_run_id = self.randrange(60)
        start_time = self.time()
        return {
            "step_run_id": step_run_id,
            "flow_run_id": flow_run_id,
            "flow_id": self.pick(*[flow_run_id % 12] * 9, 40),
            "step_id": self.randrange(95),
            "flow_run_pos": step_run_id,
            "start_time": start_time,
            "end_time": self.pick(
                None,
                *(
                    start_time + timedelta(seconds=seconds)
                    for seconds in (0.9, 61.5, -1.5, 7200)
                ),
            ),
            "timeout_seconds": self.pick(0, 1, 300, 2**31 - 1),
            "result_count": self.pick(0, 5, 2**31 - 1),
            "result_json": self.damaged(
                self.some({"increment_value": self.pick(7, 1.5, "2024", "", None, [1])})
            ),
            "after_step_run_id": {0: 0, 50: 51}.get(
                step_run_id, self.pick(*[step_run_id - 1] * 12, None, self.link(260))
            ),
            "incremental_flag": self.flag(0.7),
            "success_flag": self.flag(0.8),
            **{
                f"{name}_flag": self.flag(0.08)
                for name in ("error", "disabled", "skipped", "invalidated")
            },
            "error_message": self.choice(TEXTS),
        }

    def note(self, note_id: int) -> dict:
        row_number_variants = ([], [3], [2, 2, 1], [None], [None, "a"], 5, None)
        sections = {
            name: {"row_numbers": self.choice(row_number_variants)}
            for name in ("affected_rows", "affected_rows_current")
        }
        counters = ("reads", "writes", "creates", "updates", "deletes", "errors")
        return {
            "note_id": note_id,
            "created_on": self.time(),
            "flow_run_id": self.pick(1, 1, self.link(80)),
            "message": self.choice(TEXTS),
            "message_type": self.pick(None, "ERROR", "error", "SUCCESS"),
            **{f"count_{name}": self.pick(None, 1, 2**31 - 1) for name in counters},
            "context_data": self.damaged(
                self.pick(
                    self.some(sections),
                    self.some(sections),
                    [sections],
                    {"affected_rows": [1]},
                )
            ),
            "visible_for_roles": self.pick(
                "",
                "BUYER,AUDITOR,BUYER",
                " BUYER",
                "buyer",
                "AUDITOR_LEAD",
                ",AUTHENTICATED",
            ),
        }
