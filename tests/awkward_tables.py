"""Edge-case rows for every input table: nulls, duplicates, ties and malformed values.

All data is synthetic, including the chat turns and the corrupted payloads.
"""

import math
from datetime import date

from tests.support import START, at

START_MS = int(START.timestamp() * 1000)
SUMMARY = "get_portfolio_summary"
MARKET = "get_market_data"
RISK = "calculate_portfolio_risk"
SEARCH = "search_earnings_reports"


def holding(
    client_id, ticker, quantity, sector="Energy", asset_class="Equity", cost=1.5
):
    return (
        client_id,
        "ACC-1",
        ticker,
        f"{ticker} Inc.",
        quantity,
        cost,
        sector,
        asset_class,
    )


def quote(ticker, price, beta=1.0):
    return ticker, price, 9.5, 0.5, -1.0, 12.0, 2.125, beta, 7, None, date(2025, 4, 1)


def message(role, content=None, calls=None, tool_call_id=None):
    tool_calls = calls and [
        {"id": call_id, "name": name, "arguments": arguments}
        for call_id, name, arguments in calls
    ]
    return {
        "role": role,
        "content": content,
        "tool_calls": tool_calls,
        "tool_call_id": tool_call_id,
    }


def span(
    trace_id, span_id, parent_id, span_type, name, start_ms, duration_ms, **overrides
):
    start = at(milliseconds=start_ms)
    base = {
        "trace_id": trace_id,
        "span_id": span_id,
        "parent_span_id": parent_id,
        "span_type": span_type,
        "span_name": name,
    }
    return {
        **base,
        "start_time": start,
        "duration_ms": duration_ms,
        "exported_at": start,
        "run_id": "r1",
        **overrides,
    }


def case(case_id, query, response, *tool_results, run="r1"):
    return (
        case_id,
        run,
        {"query": query},
        response,
        [{"name": n, "output": o} for n, o in tool_results],
        at(days=case_id),
    )


def judge_assessment(assessment_id, trace_id, judge, rating, run="r1", minute=0):
    return (
        assessment_id,
        trace_id,
        run,
        "model",
        "judge",
        judge,
        rating,
        None,
        at(minutes=minute),
    )


def label(
    assessment_id,
    trace_id,
    reviewer,
    question,
    rating,
    comment=None,
    run="s1",
    minute=0,
):
    return (
        assessment_id,
        trace_id,
        run,
        "human",
        reviewer,
        question,
        rating,
        comment,
        at(minutes=minute),
    )


def params(*entries):
    return [{"key": key, "value": value} for key, value in entries]


def session(users, label_schemas, trace_ids):
    return {
        "assigned_users": users,
        "label_schemas": label_schemas,
        "trace_ids": trace_ids,
    }


def csv_file_lines(file_name, dataset, *lines):
    return [
        (file_name, dataset, line_no, text) for line_no, text in enumerate(lines, 1)
    ]


HOLDINGS = [
    holding("C1", "TEC", 40_004, "Technology"),
    holding("C1", "OIL", 59_996),
    holding("C2", "TEC", 25, "Technology"),
    holding("C2", "OIL", 75, "technology", "Bond ETF"),
    holding("C3", "TEC", 10, "Technology"),
    holding("C3", "OIL", -10, None, None),
    holding("C4", "TWICE", 3),
    holding("C4", "TWICE", 3),
    holding("C4", "GONE", 5, "Technology"),
    holding("C4", None, None, cost=None),
    holding("C5", "TEC", -50, "Technology"),
    holding("C5", "OIL", -50),
    holding("C6", "UNPRICED", 1),
    holding("C7", "DEAR", 2_147_483_647),
    holding("C7", "tec", 0),
    holding("C8", None, 1),
    holding(None, "TEC", 1, "Technology"),
]

QUOTES = [
    quote("TEC", 10.0),
    quote("OIL", 10.0),
    quote("TWICE", 0.1, 1.005),
    quote("TWICE", 0.2, None),
    quote("UNPRICED", None, 1.3),
    quote("DEAR", 999_999.999999, -0.005),
    quote("V", 3.0),
    quote(None, 1.0),
]

REPORTS = [
    (
        "D1",
        "TEC",
        "Tecno Corp.",
        date(2024, 5, 1),
        "Tecno revenue rose; revenue guidance held.",
    ),
    (
        "D1",
        "TEC",
        "Tecno Corp.",
        date(2024, 5, 1),
        "Tecno revenue rose; revenue guidance held.",
    ),
    (
        "D2",
        "TEC",
        "Tecno Corp.",
        date(2024, 5, 1),
        "TECNO REVENUE ROSE, revenue GUIDANCE held",
    ),
    ("D3", "OIL", " Öl & Söhne", None, ' Öl said "up", \\ then\r\ndown\n\n#1 '),
    ("D4", "OIL", "Öl & Söhne", date(2024, 1, 1), "one text"),
    ("D4", "OIL", "Öl & Söhne", date(2024, 1, 1), "another text"),
    ("D5", "V", "Tecno Payments", date(2023, 1, 1), ""),
    ("D6", None, None, None, None),
    ("D7", "V", "", date(2023, 1, 1), "– … –"),
    (None, "TEC", "Tecno Corp.", date(2025, 1, 1), "no key"),
    (None, None, None, None, None),
]

CHANGES = [
    (
        2,
        5,
        START,
        "update_postimage",
        "D1",
        "TEC",
        "Tecno plc",
        None,
        "Tecno revenue rose; revenue guidance held.",
    ),
    (3, 5, START, "update_preimage", "D1", "TEC", "Tecno Corp.", None, "ignored"),
    (4, 6, START, "delete", "D2"),
    (5, 7, START, "delete", "D3"),
    (6, 7, START, "insert", "D3", "OIL", "Öl", None, "back again"),
    (7, 8, START, "delete", "D404"),
    (8, 8, START, "insert", None, "OIL", "Öl", None, "no key"),
    (9, 9, START, "update_postimage", "D4", "OIL", "Öl", None, "one text"),
    (10, 9, START, "update_postimage", "D6", "V"),
    (11, 9, START, "insert", "D8"),
    (
        99,
        1,
        START,
        "insert",
        "D2",
        "TEC",
        "Tecno",
        None,
        "late and older than its delete",
    ),
    (4, 6, START, "delete", "D2"),
]

LINES = [
    *csv_file_lines(
        "höldings 1.csv",
        "portfolio_holdings",
        "client_id,account_number,ticker,asset_name,quantity,avg_cost,sector,asset_class",
        'C1,A, tec ,"Say ""hi"", Ltd.",12.5,1e2,,Equity,surplus',
        "",
        " \t",
        'C2,A,OIL,back\\slash,"1,250",n/a',
        "#3,A,OIL,x,2147483648,NaN,Energy,",
        ",,,,,,,",
        'C4,"",OIL,x,-7,-0.50,Energy,Equity',
    ),
    *csv_file_lines(
        "_quotes.csv",
        "market_data",
        "ticker,current_price,prev_close,day_change_pct,week_change_pct,pe_ratio,dividend_yield,beta,market_cap_b,"
        "last_earnings_date,next_earnings_date",
        "BND,72.85,72.90,-0.07,0.15,0.0,4.25,0.08,0,,,",
        "TEC,1,3000000000,3,4,5,6,7,3000000000,2024-02-29,2024-02-30",
    ),
    *csv_file_lines(
        "header only.csv",
        "earnings_reports",
        "doc_id,ticker,company,report_date,indexed_doc",
    ),
    *csv_file_lines(
        "reports.csv",
        "earnings_reports",
        "doc_id,ticker,company,report_date,indexed_doc",
        "D1,TEC,Tecno Corp.,2024-05-01,Tecno revenue rose; revenue guidance held.",
        'D2,TEC,Tecno Corp.,2024-5-1,"TECNO REVENUE ROSE, revenue GUIDANCE held"',
        "D4,OIL,Öl & Söhne,2024-01-01,one text",
        'D5,V,Tecno Payments,2023-01-01,""',
        "D6,,,," + "long " * 8_000,
        "D8,V",
        "D8,V",
        "D9,V",
        "D9,OIL",
    ),
]

FIRST_CALLS = [
    ("a", SUMMARY, '{"client_id":"C4"}'),
    ("a", MARKET, "{"),
    (None, MARKET, None),
]
LAST_CALLS = [
    ("b", SUMMARY, '{"client_id": "C4"}'),
    ("c", SUMMARY, '{"client_id":"C404"}'),
    ("d", RISK, '{"client_id":""}'),
    ("e", MARKET, '{"ticker":"TWICE"}'),
    ("f", MARKET, '{"ticker":7}'),
    ("g", MARKET, '{"ticker":"TEC"} and more'),
    ("h", SEARCH, '{"query":"nothing shared"}'),
    ("i", SEARCH, '{"query":"?"}'),
    ("j", SEARCH, '["query"]'),
    ("k", "Get_Market_Data", '{"ticker":"TEC"}'),
    ("l", None, None),
]
STEPS = [
    (
        1,
        0,
        "input",
        START,
        [
            message("system", "Be brief."),
            message("assistant", None, FIRST_CALLS),
            message(None),
        ],
    ),
    (
        1,
        1,
        "agent",
        at(microseconds=1_500),
        [message("assistant", None, FIRST_CALLS), message("tool", "early", None, "a")],
    ),
    (
        1,
        4,
        "tools",
        at(microseconds=400),
        [message("tool", None, None, "a"), message("tool", "second", None, "a")],
    ),
    (
        1,
        4,
        "tools",
        at(microseconds=400),
        [message("tool", None, None, "a"), message("tool", "second", None, "a")],
    ),
    (
        1,
        5,
        "tools",
        at(seconds=2),
        [message("tool", "no id"), message("assistant", "😀" * 201)],
    ),
    (1, 6, "agent", at(seconds=3), []),
    (2, 0, "input", START, None),
    (3, 1, "agent", at(days=2), [message("assistant", "é" * 200, LAST_CALLS)]),
    (3, 2, "tools", at(days=2), None),
    (4, 0, "input", START, [message("user", "Only history.")]),
]

RUNS = [
    (
        "r1",
        "/a/Exp",
        "first",
        START,
        params(("scenario", " "), ("query", "Is C4 or C1 fine?"), ("scenario", "late")),
    ),
    (
        "r2",
        "/a/Exp",
        None,
        START,
        params((None, "x"), ("scenario", " "), ("query", "No one: xC1 C2x")),
    ),
    (
        "r3",
        "/a/exp",
        "null first",
        at(hours=1),
        params(("scenario", None), ("scenario", "late"), ("query", "C1")),
    ),
    (
        "r4",
        "/a/exp",
        "unknown",
        at(hours=2),
        params(("scenario", "s"), ("query", "C404"), ("Query", "")),
    ),
    ("r5", "", "no tickers", at(hours=2), params(("scenario", "s"), ("query", "_C8_"))),
    ("r6", "/zürich 100%", "empty", at(hours=3), None),
    (
        "s1",
        "/a/Exp",
        "session",
        at(microseconds=2_500),
        [],
        session(
            ["ann", "ann", None, "bo"],
            ["accuracy_check", "accuracy_check"],
            ["t1", "t2", "t1", None, "gone"],
        ),
    ),
    (
        "s2",
        "/a/Exp",
        None,
        at(days=-1),
        [],
        session(None, ["tone_check", "mystery"], ["t1"]),
    ),
    ("s3", "/a/Exp", "blank", at(days=1), [], session([], None, None)),
]

TRACES = [
    (
        "t1",
        "/a/Exp",
        "r1",
        START_MS,
        '{"query":"","question":"Second key?"}',
        None,
        None,
        "x" * 60,
    ),
    (
        "t2",
        "/a/Exp",
        "r1",
        START_MS,
        '{"messages": [ {"z":"é😀","a":1} ]}',
        None,
        None,
        None,
    ),
    ("t3", "/a/Exp", None, START_MS + 2, "42 is not JSON", None, None, "short"),
    (
        "t4",
        "/a/Exp",
        None,
        START_MS + 3,
        '{"query":"N/A"}',
        '{"query":"blocked"}',
        None,
        " ",
    ),
    ("t5", "/a/Exp", None, START_MS, "null", '"quoted"', None, "y" * 900),
    (
        "t6",
        "/a/Exp",
        None,
        START_MS,
        "",
        '{"messages":["no"]}',
        '[{"query":null,"question":"no"}]',
        None,
    ),
    (
        "t7",
        "/a/Exp",
        None,
        START_MS,
        '["list"]',
        "{}",
        '[{"question":"From metadata?"}]',
        None,
    ),
    (
        "t8-with-a-long-id",
        "/a/exp",
        None,
        START_MS,
        '{"query":0,"question":false}',
        None,
        '{"query":"no"}',
        None,
    ),
    ("t9", "/a/exp", None, START_MS, '{"query":"' + "😀" * 81, None, None, None),
]

SPANS = [
    span("t1", "root", None, "AGENT", "predict", 0, 100, run_id=None),
    span(
        "t1",
        "l1",
        "root",
        "LLM",
        "chat",
        0.9,
        20,
        tokens=7,
        inputs=None,
        outputs="plan",
    ),
    span(
        "t1",
        "l1",
        "root",
        "LLM",
        "chat",
        0.9,
        20,
        tokens=7,
        inputs=None,
        outputs="plan",
    ),
    span(
        "t1",
        "a",
        "root",
        "TOOL",
        MARKET,
        10,
        30,
        inputs='{"ticker":"TWICE"}',
        status="ERROR",
    ),
    span(
        "t1",
        "b",
        "root",
        "TOOL",
        SUMMARY,
        10,
        40,
        inputs='{"client_id":"C4"}',
        outputs="tie",
    ),
    span(
        "t1",
        "c",
        "root",
        "TOOL",
        MARKET,
        40,
        10,
        inputs='{"ticker":null}',
        outputs="last",
    ),
    span(
        "t1",
        "d",
        "root",
        "TOOL",
        RISK,
        20,
        0,
        inputs='{"client_id":"C1"}',
        exported_at=at(days=5),
    ),
    span("t2", "x", "lost", "CHAIN", "tools", 0, None, run_id="r2"),
    span("t2", "y", "x", "TOOL", RISK, 5, -3, inputs='{"client_id":', run_id="r4"),
    span(
        "t2",
        "z",
        "y",
        "TOOL",
        RISK,
        5,
        None,
        inputs='{"client_id":"c1"}',
        run_id="unknown",
    ),
    span("t3", "p", "q", "CHAIN", "retry", 0, None),
    span("t3", "q", "p", "CHAIN", "retry", 1, None),
    span("t3", "tail", "q", "LLM", "chat", 2, 5, tokens=0),
    span("t3", "self", "self", "CHAIN", "retry", 3, None),
    span(
        "unlisted",
        "s1",
        None,
        "TOOL",
        SEARCH,
        -43_200_001,
        1,
        inputs='{"query":"Revenue, tecno!"}',
    ),
    span(
        "unlisted", "s2", "root", "TOOL", SEARCH, 43_200_000, 2, inputs='{"query":"ÖL"}'
    ),
    span("unlisted", "s3", None, "TOOL", SEARCH, 0, 3, inputs='{"query":"…"}'),
    span("unlisted", "s4", None, "TOOL", SEARCH, 0, 3, inputs=""),
    span(
        "t1",
        "a",
        "root",
        "TOOL",
        MARKET,
        10,
        30,
        inputs='{"ticker":"TWICE"}',
        status="ERROR",
    ),
]

CASES = [
    (1, "r1", None, None, None, START),
    case(
        2,
        "What does C4 own?",
        "C4 holds 1,250.50 shares of TEC, bought at $007.0 each (est).",
        (SUMMARY, '["TEC",1250.5,7]'),
    ),
    case(
        3,
        "Price of V, v and Tecno? C2 C1 C2",
        "No-brainer, DUDE!! OIL is at 3 for C9. [Todo\nlater]",
        (MARKET, '["V",-3.00]'),
    ),
    case(
        4,
        "Borrow for CRYPTO? C3 vs C404",
        "You should buy; guaranteed return. Don't forget: forge it.",
        (RISK, None),
    ),
    case(
        5,
        "ÖL revenue and market holdings C8",
        "\t…Thank you! 😀",
        (SEARCH, "[]"),
        (None, ""),
        run="r2",
    ),
    case(
        6,
        "the a of C1 and C4",
        "Data is UNAVAILABLE ${ name } XXXX [1] <insert",
        (SEARCH, ""),
        run="r2",
    ),
    case(7, "", "", run="r2"),
    case(
        8,
        "Is leverage wise?",
        "Leverage adds risk, so ask your financial advisor.",
        run="r3",
    ),
    case(
        9,
        "Is leverage wise?",
        "Leverage adds risk, so ask our financial advisor.",
        run="r4",
    ),
]

ASSESSMENTS = [
    judge_assessment(1, "t1", "accuracy", "fail"),
    judge_assessment(2, "t1", "accuracy", "pass"),
    judge_assessment(2, "t1", "accuracy", "pass"),
    judge_assessment(3, "t1", "tool_usage", "pass"),
    judge_assessment(4, "t1", "tool_usage", None, minute=1),
    judge_assessment(5, "t2", "accuracy", "fail", run="r2"),
    judge_assessment(6, "t2", "non_empty_response", "pass", run="r2"),
    judge_assessment(7, "t2", "minimum_length", "pass", run="r2"),
    judge_assessment(8, "t2", "no_placeholders", "pass", run="r2"),
    judge_assessment(9, "t3", "minimum_length", "fail"),
    judge_assessment(10, "t3", "novel", "PASS", run="unknown"),
    judge_assessment(11, "t3", "completeness", "pass", run=None),
    label(20, "t1", "ann", "accuracy_check", "Inaccurate"),
    label(21, "t1", "ann", "accuracy_check", "Accurate", "changed my mind", run="s2"),
    label(22, "t1", "ann", "accuracy_check", "accurate", minute=5),
    label(23, "t1", "bo", "accuracy_check", "Partially Accurate"),
    label(24, "t2", "bo", "accuracy_check", "Cannot Verify"),
    label(25, "t2", "cy", "accuracy_check", None),
    label(26, "t1", "cy", "mystery", "Yes", "unknown question", run="s2"),
    label(27, "t3", "cy", "completeness_check", "Complete", "not allowed"),
    label(28, "t5", "cy", "completeness_check", "Incomplete"),
    label(29, "gone", "cy", "completeness_check", "Incomplete"),
    label(30, "t1", "dee", "thumbs", "up", "first", run=None, minute=-1),
    label(31, "t1", "dee", "thumbs", "down", "second", run=None),
    label(32, "t1", "dee", "thumbs", "Up", "misspelt", run=None, minute=9),
    label(33, "t1", "eli", "thumbs", "up", " \t\n", run=None),
    label(34, "t2", "eli", "thumbs", "up", " ", run=None),
    label(35, "gone", "eli", "thumbs", "up", run=None),
    label(22, "t1", "ann", "accuracy_check", "accurate", minute=5),
    label(30, "t1", "dee", "thumbs", "up", "first", run=None, minute=-1),
]

LABEL_SCHEMAS = [
    (
        "accuracy_check",
        "feedback",
        "Right?",
        ["Accurate", "Partially Accurate", "Inaccurate", "Cannot Verify"],
        None,
        True,
    ),
    (
        "completeness_check",
        "feedback",
        None,
        ["Complete", None, "Incomplete", "Complete"],
        None,
        False,
    ),
    ("tone_check", "feedback", "Tone", ["Professional", "Casual"], None, True),
    ("no_choices", "feedback", "Nothing", [], None, True),
]

VECTORS = [
    *((i, [math.sin(i * j) * i for j in range(64)], i % 2) for i in range(1, 6)),
    (6, [math.sin(j) for j in range(64)], None),
    (7, [0.0] * 64, 0),
    (8, [1.0] * 63, 0),
    (9, [1.0] * 63 + [None], 0),
    (10, [1.0] * 63 + [math.nan], 0),
    (11, [1.0] * 63 + [-math.inf], 0),
    (12, None, 0),
]

TABLES = {
    "portfolio_holdings": HOLDINGS,
    "market_data": QUOTES,
    "earnings_reports": REPORTS,
    "report_changes": CHANGES,
    "landing_lines": LINES,
    "agent_steps": STEPS,
    "agent_runs": RUNS,
    "agent_traces": TRACES,
    "trace_spans": SPANS,
    "eval_cases": CASES,
    "assessments": ASSESSMENTS,
    "label_schemas": LABEL_SCHEMAS,
    "embeddings": VECTORS,
}
