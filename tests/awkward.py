"""Generate a small warehouse of edge-case test data. All IDs, names, numbers and malformed strings are synthetic.

Values are sampled from small sets around each boundary used by the jobs, so ties, duplicates and near misses
are common. Every nullable column contains some nulls, and one customer and one loan are hot keys to simulate skew.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal

from lendloom.plans.contacts.statuses import STATUS_CLASSES

NAN, INFINITY = float("nan"), float("inf")

MONTH_ENDS = [
    date(2024 + (10 + n) // 12, (10 + n) % 12 + 1, 1) - timedelta(days=1)
    for n in range(14)
]
SNAPSHOT_DATES = [
    *MONTH_ENDS,
    date(2025, 11, 10),
    date(2025, 3, 15),
    date(2025, 8, 15),
    date(2025, 10, 15),
]

APP_IDS = [f"0{number:03d}" for number in range(120)]
LENDING_IDS = [f"9{number:03d}" for number in range(70)]
LOAN_IDS = [f"07{number:03d}" for number in range(140)]
FACILITY_IDS = [f"F{number:02d}" for number in range(70)]

AMOUNTS = [
    0,
    0.5,
    1,
    -1,
    8,
    200,
    201,
    1234.5,
    500_000,
    500_000.01,
    1_000_000,
    7_500_000,
]
LIMITS = [
    "4999999.99",
    "5000000",
    "10000000.0",
    "10000001",
    "20000000",
    "25000000.50",
    "0",
    "007",
]
MALFORMED_LIMITS = [
    "N/A",
    "7.500.000",
    "",
    " 5",
    "5\n",
    "1e6",
    "-5",
    "5.",
    "1.234",
    "1" * 16,
    "٣",
]
MALFORMED_DATES = [
    "2025-02-30",
    "2025-3-01",
    "14/08/2025",
    "",
    "2025-03-01\n",
    "2025-03-01 ",
    "0000-01-01",
]
MALFORMED_TIMES = [
    "24:00:00",
    "9:05",
    "10:61:00",
    "10:00:60",
    "",
    "10:00:00\n",
    "2025-03-01 10:00:00+07",
]
DAYS_LATE = [
    0,
    0,
    0,
    0,
    -2,
    1,
    3,
    4,
    10,
    11,
    30,
    31,
    60,
    61,
    90,
    91,
    120,
    121,
    150,
    151,
    180,
    181,
]
CALL_RESULTS = [status for statuses in STATUS_CLASSES.values() for status in statuses]
SCREENS = [
    "CLICK_DL_entry_banner",
    "INIT_DL_inquiry_overview",
    "CLICK_DL_hub_offer",
    "INIT_DL_draw_landing",
    "INIT_DL_draw_drawdown",
    "INIT_DL_draw_confirm",
    "INIT_DL_draw_pii",
    "INIT_DL_draw_agreement",
    "CLICK_DL_draw_agreement_sign",
    "X_DL_draw_pii_DL_entry_",
    "XxDLxentryx",
    "click_dl_entry_banner",
]


class RandomDataGenerator(random.Random):
    def pick(self, *choices):
        """Return a random choice, or None with 5% probability."""
        return None if self.random() < 0.05 else self.choice(choices)

    def label(self, *choices):
        """Like ``pick``, but occasionally lowercase the value or append a trailing space."""
        label = self.pick(*choices)
        return (
            label and self.choices([label, label.lower(), f"{label} "], [30, 1, 1])[0]
        )

    def key(self, ids):
        return self.pick(ids[0], self.choice(ids), self.choice([*ids, "unknown", ""]))

    def day(self) -> date:
        return self.choice(MONTH_ENDS) + timedelta(
            days=self.choice([-5, -4, -1, 0, 1, 5, 15])
        )

    def near(self, day: date, *offsets: int):
        return self.pick(*[day + timedelta(days=offset) for offset in offsets])

    def moment(self, day):
        times = [
            time(0),
            time(2, 30),
            time(8, 59, 59),
            time(9),
            time(17, 59),
            time(23, 59, 59, 999_999),
        ]
        return day and datetime.combine(day, self.choice(times))

    def some(self, items, fraction: float):
        return [item for item in items if self.random() < fraction]

    def with_repeats(self, rows):
        rows = list(rows)
        rows += self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows)
        return rows


def _offer_day(person_index: int) -> date:
    """Return the anchor date for a person's offers, facility and loan screen events, so they often match in joins."""
    return date(2025, 1, 2) + timedelta(days=person_index * 83 % 300)


def _customers(rng: RandomDataGenerator):
    records = [(customer_id, "LFS") for customer_id in APP_IDS] + [
        (customer_id, "LP") for customer_id in LENDING_IDS
    ]
    records += [
        (f"5{number:03d}", rng.choice(["LEGACY", "SHARIA", "lfs", "LFS"]))
        for number in range(40)
    ]
    for customer_id, source in records:
        person_index = int(customer_id[1:])
        national_id = rng.pick(
            *[f"99{person_index:014d}"] * 12, "0" * 16, "000", "", "9900000000000001"
        )
        start_date = rng.pick(rng.day(), date(2025, 8, 1))
        for snapshot_date in rng.some(SNAPSHOT_DATES, 0.92):
            phone_suffix = person_index if rng.random() < 0.985 else rng.randrange(120)
            yield {
                "business_date": snapshot_date,
                "customer_id": customer_id,
                "id_number": rng.pick(national_id),
                "customer_source": source,
                "customer_start_date": start_date,
                "full_name": rng.pick(
                    f"Ñu {person_index}",
                    f" ñu {person_index} ",
                    f"Ñu  {person_index}",
                    "Ébi Uvo",
                    "",
                    " ",
                ),
                "date_of_birth": rng.pick(
                    date(1970 + person_index % 40, 12, 31), date(2005, 1, 1)
                ),
                "gender": rng.pick("F", "M"),
                "occupation": rng.label("EMPLOYEE", ""),
                "province": rng.label("North", "North", "South", "Éast"),
                "partner_name": rng.pick("Café", "Zed", "alpha", "", None),
                "business_unit": rng.label("Funding", "Lending"),
                "customer_risk_status": rng.label("LOW", "LOW", "MEDIUM", "HIGH"),
                "is_on_pep": rng.pick(False, False, True),
                "is_on_tbl": rng.pick(False, False, True),
                "is_on_bbl": rng.pick(False, True),
                "phone_number": rng.pick(
                    *[f"0800{phone_suffix:08d}"] * 5, "-", "0800", "080000000000\n"
                ),
                "customer_status": rng.label(*["ACTIVE"] * 6, "CLOSED"),
                "total_balance": rng.pick(*AMOUNTS),
                "balance_tier_description": rng.pick("1. Empty", "2. Some"),
            }


def _generate_offers(rng: RandomDataGenerator):
    for number in range(500):
        customer_id = rng.key(APP_IDS)
        offer_date = (
            _offer_day(int(customer_id))
            if customer_id in APP_IDS and number % 3
            else rng.day()
        )
        created_at = rng.moment(
            rng.pick(*[offer_date] * 12, date(2025, 3, 26), date(2025, 3, 27))
        )
        product_code = rng.label("DL06", "DL08", "DL09", None)
        for snapshot_date in rng.some(
            [day for day in SNAPSHOT_DATES if -5 < (day - offer_date).days < 100], 0.9
        ):
            yield {
                "business_date": snapshot_date,
                "loan_offer_id": f"OF{number:04d}",
                "customer_id": customer_id,
                "product_code": product_code,
                "offer_status": rng.label(*["ENABLED"] * 6, "BLOCKED", "CLOSED"),
                "risk_bracket": rng.label("L", "H"),
                "installment_initial_facility_limit": rng.pick(
                    *LIMITS, rng.choice(MALFORMED_LIMITS), None
                ),
                "overdraft_initial_facility_limit": rng.pick(
                    *LIMITS, *MALFORMED_LIMITS
                ),
                "created_at": created_at,
                "updated_at": rng.pick(
                    created_at, datetime.combine(snapshot_date, time(0))
                ),
                "expires_at": rng.moment(
                    rng.pick(
                        offer_date + timedelta(days=31),
                        rng.near(snapshot_date, 0, 1, 30, 31),
                    )
                ),
                "agreement_agreed_at": rng.moment(
                    rng.pick(
                        None, None, offer_date, rng.near(snapshot_date, -31, -1, 0)
                    )
                ),
            }


def _generate_whitelists(rng: RandomDataGenerator):
    for _ in range(1500):
        yield {
            "business_date": rng.choice(MONTH_ENDS)
            + timedelta(days=rng.choice([0, 1])),
            "feed": rng.choice(["BAU", "BAU", "CT", "CT", "Weekly", "bau"]),
            "customer_id": rng.key(APP_IDS),
            "waterfall_failure_step": rng.label(
                *["99. Passed Underwriting Waterfall"] * 5, "01. Too young"
            ),
            "flag_offer_upload": rng.label("Yes", "Yes", "Yes", "No"),
            "category": rng.pick("CT 1", "CT 2", "Éa", "", None),
            "risk_group": rng.pick("L", "H", None),
            "ews_calibrated_scores_bin": rng.pick("01", "02", None),
        }


def _generate_score_feeds(rng: RandomDataGenerator):
    deliveries = ["dev", "dev", "dev", "oot", "sept", "oct", "nov"]
    feeds = [
        f"{model}_{delivery}" for model in ("new", "carry") for delivery in deliveries
    ]
    feature_values = [0.0, -0.0, 1.0, 2.0, 2.0, -3.5, 1e9, NAN, INFINITY]
    for _ in range(2500):
        customer_id = rng.key(APP_IDS) or ""
        period = rng.near(rng.choice(MONTH_ENDS), 0, 0, -15)
        key = f"{customer_id}|{rng.choice(['1', '01', ''])}|{period}"
        malformed_keys = [
            f"{key}|more",
            f"{customer_id}|1",
            "",
            f"{customer_id}|1|{rng.choice(MALFORMED_DATES)}",
        ]
        yield {
            "feed": rng.choice(
                [*feeds, "retired_dev", "new", "lone_oct", "new_oct_late"]
            ),
            "primary_key": rng.pick(*[key] * 20, *malformed_keys),
            "split_tagging": rng.label("train", "train", "test", "oot"),
            "flag_takeup": rng.pick(0, 0, 0, 1, 1, 2),
            "scores": rng.pick(
                0.0, 1.0, 0.5, -1.0, 1.25, NAN, *[round(rng.random(), 2)] * 12
            ),
            "scores_bin": rng.pick(
                *map(float, range(10)), 2.5, -0.0, 10.0, NAN, INFINITY
            ),
            "balance_min_1m": rng.pick(rng.random(), NAN),
            "app_events_1m": rng.pick(*feature_values),
            "transfers_3m": rng.pick(*feature_values),
            "bureau_utilisation": rng.pick(0.5),
            "device_make": rng.label("Korvane", "Zentho", "3", ""),
        }


def _generate_risk_scores(rng: RandomDataGenerator):
    for _ in range(1500):
        features = {
            "monthly_income": rng.pick(1e6, 2e6, 5e6, NAN),
            "debt_ratio": rng.pick(0.1, 0.5, -INFINITY),
        }
        yield {
            "scored_at": rng.moment(rng.day()),
            "model_name": rng.choice(["ews", "ews", "device", "bureau", "EWS"]),
            "customer_id": rng.key(APP_IDS),
            "appid": rng.pick("1", "01", ""),
            "calibrated_score": rng.pick(500, 700, 700, None),
            "calibrated_score_bin": rng.pick("L", "M", "H", None),
            "raw_features": rng.pick(features),
        }


def _generate_facilities(rng: RandomDataGenerator):
    for number, facility_id in enumerate(FACILITY_IDS):
        customer_id = rng.pick(
            *[LENDING_IDS[number]] * 8, LENDING_IDS[1], APP_IDS[2], "unknown"
        )
        start_date = rng.near(_offer_day(number), 0, 1, 1, 10, 10, 31)
        facility_type = rng.pick(*["FDL"] * 8, "FPL", "XFDL")
        for snapshot_date in rng.some(
            [day for day in SNAPSHOT_DATES if day >= _offer_day(number)], 0.9
        ):
            yield {
                "business_date": snapshot_date,
                "facility_reference": facility_id,
                "cif": customer_id,
                "facility_type": facility_type,
                "deal_type": rng.pick("DL06", "DL08"),
                "status": rng.label("ACTIVE", "CLOSED"),
                "start_date": start_date,
                "maturity_date": rng.near(snapshot_date, -1, 1, 365),
                "initial_plafond": rng.pick(*AMOUNTS),
                "plafond": rng.pick(*AMOUNTS),
                "outstanding": rng.pick(*[-amount for amount in AMOUNTS]),
                "dpd_principal": rng.pick(*DAYS_LATE),
                "dpd_final": rng.pick(*DAYS_LATE),
                "collectability": rng.pick(*range(7)),
                "impairment_drawn": rng.pick(*AMOUNTS),
                "impairment_undrawn": rng.pick(*AMOUNTS, None),
            }


def _loan_start_date(loan_id: str) -> date:
    return date(2024, 10, 1) + timedelta(days=(int(loan_id[2:]) + 2) * 61 % 400)


def _borrower_id(loan_id: str) -> str:
    return APP_IDS[int(loan_id[2:]) % 90 if int(loan_id[2:]) % 3 else 0]


def _generate_loans(rng: RandomDataGenerator):
    for loan_id in LOAN_IDS:
        start_date, facility_id = _loan_start_date(loan_id), rng.key(FACILITY_IDS)
        for snapshot_date in rng.some(
            [day for day in SNAPSHOT_DATES if day >= start_date], 0.95
        ):
            yield {
                "business_date": snapshot_date,
                "deal_reference": loan_id,
                "facility_reference": facility_id,
                "lfs_customer_id": rng.pick(_borrower_id(loan_id)),
                "deal_type": rng.label(*["DL06", "DL08"] * 5, "DL09", "PL01"),
                "status": rng.label("ACTIVE", "ACTIVE", "CLOSED"),
                "mob": rng.pick(
                    (snapshot_date.year - start_date.year) * 12
                    + snapshot_date.month
                    - start_date.month
                ),
                "start_date": rng.near(start_date, *[0] * 8, 31),
                "facility_start_date": rng.pick(start_date),
                "first_due_date": rng.near(start_date, 30),
                "maturity_date": rng.near(start_date, 90, 120),
                "closed_date": rng.near(snapshot_date, 0, -1, -31, -200),
                "close_reason": rng.label(*["NORMAL"] * 12, "WO", None),
                "plafond": rng.pick(*AMOUNTS),
                "plafond_facility": rng.pick(*AMOUNTS),
                "outstanding_balance": rng.pick(*[-amount for amount in AMOUNTS]),
                "days_past_due": rng.pick(
                    *DAYS_LATE[: 11 if int(loan_id) % 2 else None]
                ),
                "acct_3dpd_max": rng.pick(0, 0, 0, 1, 1, 1, 2, -1),
                "write_off_amount": rng.pick(-100, -0.5, None),
                "recovery_amount": rng.pick(-10, None),
            }


def _generate_calls(rng: RandomDataGenerator):
    for _ in range(4000):
        loan_id = rng.key(LOAN_IDS[:110])
        offset = rng.choice(
            [-1, 0, 29, 30, 31, 33, 34, 37, 38, 58, 59, 60, 61, 62, 90, 91]
        )
        call_date = _loan_start_date(
            loan_id if loan_id in LOAN_IDS else LOAN_IDS[1]
        ) + timedelta(days=offset)
        call_time = rng.choice(["00:00:00", "02:30:00", "23:59:59"])
        timestamps = [
            f"{call_date} {call_time}+00",
            f"2025-03-09 {call_time}+00",
            f"2025-02-30 {call_time}+00",
        ]
        yield {
            "business_date": call_date + timedelta(days=rng.choice([0, 0, 0, 1, 7])),
            "call_date": rng.pick(*[str(call_date)] * 12, rng.choice(MALFORMED_DATES)),
            "call_time": rng.pick(
                call_time, call_time, *timestamps, rng.choice(MALFORMED_TIMES)
            ),
            "card_no": loan_id,
            "dpd": rng.pick(-1, 0, 5),
            "status": rng.label(
                rng.choice(CALL_RESULTS),
                "Pickup",
                "No Answer",
                "WA - Read",
                " CLAIM",
                "READ",
            ),
            "remark": rng.label(
                "Predictive 1",
                "(Main) said (no)",
                "()",
                "(open",
                "x (y)",
                '(a\nb) "c"',
                None,
            ),
            "collector": rng.pick("SYSTEM", "SYSTEM", "agent_1", "agent_2", ""),
            "campaign_name": rng.label("Night IVR", "EARLY", "", None, None),
            "phone_type": rng.label("Main Phone", "Emergency Contact", "Office"),
            "person_contacted": rng.label("RPC", "TPC", None),
            "dialed_number": rng.pick(
                *["08000000000"] * 40, "0800000000", "08000000000000", "08000000000\n"
            ),
        }


def _generate_notifications(rng: RandomDataGenerator):
    for number in range(2000):
        loan_id = rng.choice([LOAN_IDS[0], *rng.choices(LOAN_IDS, k=2)])
        links = [
            f"app://loan?accountId={loan_id}&x=1",
            f"app://?accountId=&accountId={loan_id}",
            f"accountid={loan_id}",
        ]
        customer_id = rng.pick(*[_borrower_id(loan_id)] * 9, APP_IDS[1])
        yield {
            "notification_id": f"N{number:05d}",
            "notification_source": rng.choice(["APP", "WA", "wa"]),
            "customer_id": customer_id,
            "notification_code": rng.label(
                "DL_Repayment_Reminder", "DL_Overdue_Reminder", "DL_Offer_Blast"
            ),
            "notification_status": rng.label(
                "READ", "UNREAD", "FAILED", "PAYMENT PLAN"
            ),
            "deep_link": rng.pick(
                *links, links[0], "accountId=x", f"accountId={loan_id[1:]}"
            ),
            "created_at": rng.moment(
                _loan_start_date(loan_id)
                + timedelta(days=rng.choice([29, 30, 58, 60, 61, 62]))
            ),
            "sent_at": rng.moment(
                rng.near(_offer_day(int(customer_id or 0)), 0, 1, 9, 10)
            ),
            "read_at": rng.moment(
                rng.near(_offer_day(int(customer_id or 0)), 1, 30, 31)
            ),
        }


def _generate_event_properties(rng: RandomDataGenerator):
    string_properties = {
        "application_id": rng.choice(LOAN_IDS),
        "partner_id": rng.label("Sprout", "Velo"),
        "product_code": rng.pick("DL06", "DL08"),
        "status": rng.label("ACTIVATED", "Approve", "CREATED", "CREATED", "CREATED"),
    }
    entries = [
        {"key": key, "value": {"string_value": value}}
        for key, value in string_properties.items()
    ]
    for _ in range(rng.randrange(3)):
        mixed_type_value = {
            "bool_value": rng.pick(None, None, False),
            "int_value": rng.pick(None, None, 0, 2**60),
            "float_value": rng.pick(None, None, -1.5, NAN, INFINITY),
            "string_value": rng.pick(None, "", "x"),
        }
        entries.append(
            rng.pick(
                {
                    "key": rng.pick("status", "amount"),
                    "value": rng.pick(mixed_type_value),
                }
            )
        )
    rng.shuffle(entries)
    return rng.pick(*[entries] * 6, entries[:2], [])


def _generate_app_events(rng: RandomDataGenerator):
    message_events = [
        "Message Sent",
        "Message Viewed",
        "Message Clicked",
        "Push Impression",
        "Viewed Click",
        "Bounced",
    ]
    channels = [
        "Mobile Push - Android",
        "Mobile Push - iOS",
        "Push",
        "App Inbox",
        "NotificationInbox",
    ]
    for _ in range(5000):
        customer_id = rng.key(APP_IDS)
        offer_date = _offer_day(int(customer_id) if customer_id in APP_IDS else 0)
        event_time = rng.moment(
            offer_date
            + timedelta(days=rng.choice([-1, 0, 0, 1, 1, 9, 10, 11, 30, 31, 150]))
        )
        yield {
            "event_time": event_time,
            "inserted_at": event_time + timedelta(days=rng.choice([0, 10])),
            "customer_id": customer_id,
            "event_name": rng.label(
                *SCREENS, *message_events * 2, *["loan_application"] * 3
            ),
            "campaign_name": rng.pick("DL_Offer", "payday_dl", "Card"),
            "campaign_type": rng.label(*channels, "InApp", "InApp", "Email", "SMS"),
            "event_props": _generate_event_properties(rng),
        }


def _generate_balances(rng: RandomDataGenerator):
    for number in range(400):
        customer_id = rng.key(APP_IDS)
        currency = rng.label("IDR", "IDR", "USD", "EUR", "XXX")
        account_type = rng.label(
            "Main Account", "Main Account", f"Pocket {number % 15}"
        )
        deposit_terms = {
            "business_stream": rng.pick("Retail", "Sharia"),
            "interest_rate": rng.pick(Decimal("4.25"), Decimal("0.0001")),
            "tenor": rng.pick(1, 12),
            "automatic_rollover": rng.label("ARO", "NON ARO"),
            "is_early_redemption": rng.pick(True, False),
        }
        for snapshot_date in SNAPSHOT_DATES:
            for source_table in rng.some(["CORE"], 0.8) + rng.some(["TD", "core"], 0.1):
                yield {
                    "full_date": snapshot_date,
                    "source_table": source_table,
                    "account_number": f"05{number:04d}",
                    "customer_id": customer_id,
                    "customer_source": rng.label(*["LFS"] * 8, "LEGACY", "SHARIA"),
                    "account_category": rng.label("SAVINGS", "TERM DEPOSIT"),
                    "account_type": account_type,
                    "currency_code": currency,
                    "total_balance": rng.pick(*AMOUNTS),
                    "foreign_balance": rng.pick(*AMOUNTS),
                    "deposit": rng.pick(deposit_terms),
                }


def _generate_transactions(rng: RandomDataGenerator):
    for number in range(2000):
        yield {
            "transaction_id": f"TX{number:05d}",
            "customer_id": rng.key([*APP_IDS, *LENDING_IDS[:5]]),
            "transaction_datetime": rng.moment(rng.day()),
            "transaction_status": rng.label("SUCCEED", "SUCCEED", "FAILED"),
            "debit_credit_flag": rng.label("DEBIT", "CREDIT"),
            "transaction_category": rng.label("BILL", "QR"),
            "payment_service_type": rng.pick("INSTANT", "BILLER"),
            "transaction_amount": rng.pick(*AMOUNTS),
            "foreign_currency": rng.label("USD", "EUR", "IDR", None),
            "exchange_rate": rng.pick(
                0, 1, 1000, 1000.0001, 15_999.1234, 20_000, 20_000.0001, 1_590_000
            ),
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = RandomDataGenerator(seed)
    return {
        "customer_snapshots": list(_customers(rng)),
        "offer_snapshots": rng.with_repeats(_generate_offers(rng)),
        "whitelist_history": rng.with_repeats(_generate_whitelists(rng)),
        "propensity_feeds": rng.with_repeats(_generate_score_feeds(rng)),
        "risk_scores": rng.with_repeats(_generate_risk_scores(rng)),
        "facility_snapshots": rng.with_repeats(_generate_facilities(rng)),
        "loan_snapshots": list(_generate_loans(rng)),
        "collection_calls": rng.with_repeats(_generate_calls(rng)),
        "notifications": list(_generate_notifications(rng)),
        "app_events": rng.with_repeats(_generate_app_events(rng)),
        "account_balances": list(_generate_balances(rng)),
        "bank_transactions": list(_generate_transactions(rng)),
    }
