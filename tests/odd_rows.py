"""Edge-case rows rarely seen in real feeds. All data, including the malformed text, is synthetic."""

import json
from datetime import datetime, timedelta

from loanloom.fields import FEATURES
from tests.support import NOON, make_application

_NUMERIC_STRINGS = [
    " 2 ",
    "+2",
    "2.",
    "2e0",
    "\t2\r\n",
    "02",
    "-0",
    "",
    "abc",
    "1.0d",
    "1_000",
    "inf",
    "nan",
    "1e999",
    "２",
]
_DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 0, 123456)

_APPLICANTS = [
    *(
        make_application(application_id, laufkont=text, moral=text)
        for application_id, text in enumerate(_NUMERIC_STRINGS)
    ),
    make_application(20, beszeit="195", weitkred="931", verw="2.5", lebensalter="17"),
    make_application(21, lebensalter="76", hoehe="249", laufzeit="0"),
    make_application(22, hoehe=None, laufzeit="0", branch_id=None, submitted_at=None),
    make_application(23, **dict.fromkeys(FEATURES)),
    make_application(24, hoehe="1000.5", kredit="0"),
    make_application(25, hoehe="1000.50", kredit="1"),
    make_application(26, hoehe="1000.5", kredit=None),
    make_application(27, hoehe="1001", kredit="2", mixed_type_col=' "a",\r\nb\\ \r'),
    make_application(
        28,
        hoehe="1001",
        kredit=" 0 ",
        mixed_type_col="",
        submitted_at=_DST_GAP_TIMESTAMP,
    ),
    make_application(29, hoehe="1e12", arrived_at=NOON + timedelta(hours=1)),
    make_application(
        30, branch_id=2, arrived_at=NOON + timedelta(hours=1, microseconds=1)
    ),
]

REQUEST = {
    "age": 41.0,
    "gender": "1",
    "income": 5e3,
    "employment_type": 2,
    "credit_history": 3,
    "loan_amount": 15000,
    "loan_term": 360,
    "existing_loans": 0,
    "debt_to_income_ratio": 0.3,
}
_REQUEST_BODIES = [
    json.dumps(REQUEST),
    " \n" + json.dumps([REQUEST, None, 7, [REQUEST], json.dumps(REQUEST), {}]),
    json.dumps(
        REQUEST
        | {
            "age": 150,
            "gender": True,
            "income": 0,
            "loan_term": 1.5,
            "debt_to_income_ratio": [1],
        }
    ),
    json.dumps(REQUEST | {"existing_loans": 2**31}).replace("5000.0", "1e999"),
    json.dumps(REQUEST) + " trailing",
    json.dumps(REQUEST) + "," + json.dumps(REQUEST),
    json.dumps([REQUEST]) + "]",
    json.dumps([REQUEST])[:-1],
    str(REQUEST),
    "[]",
    "null",
    '"text"',
    "",
    None,
]

_CSV_UPLOADS = [
    '\ufeff\r\n"hoehe",Verw,kredit,hoehe, moral\r\n'
    ' 500\t,1,null,600\r\n\r\n"7,""0"""\n1,2,3,4,5,6\n"open,1\n \n,,"",\n',
    "kredit",
    "\n\r\n",
    'other\n5" disk\n' + '"' + "x" * 50_000 + '"',
]

_METRICS = dict.fromkeys(
    [
        "accuracy",
        "precision",
        "recall",
        "f1",
        "roc_auc",
        "average_precision",
        "training_time",
    ],
    0.5,
)
_SUMMARIES = [
    '{"model_metrics": {',
    json.dumps(
        {
            "model_metrics": {"z": _METRICS | {"f1": 0}, "a.b": _METRICS, "gone": {}},
            "data_info": None,
        }
    ),
    json.dumps(
        {
            "model_metrics": {"a.b": _METRICS | {"training_time": 10}},
            "data_info": {"output_shape": [0, 0]},
        }
    ),
    json.dumps(
        {
            "model_metrics": {
                "z": _METRICS | {"recall": "0.5", "roc_auc": 0},
                "a.b": None,
                "new": 3,
            }
        }
    ),
    json.dumps({"model_metrics": None, "feature_info": {"selected_features": 15}}),
    json.dumps([{"model_metrics": {"z": _METRICS}}]),
    "{} {}",
]

_ENTRIES = [
    {"entry_name": "model_name", "entry_text": "first"},
    None,
    {"entry_name": None, "entry_text": "nameless"},
    {"entry_name": "Z", "entry_text": "capital"},
    {"entry_name": "model_name", "entry_text": None},
]
_RUN = {
    "experiment_name": "odd é",
    "run_status": "FAILED",
    "lifecycle_stage": "active",
    "started_at": NOON,
}
_PREDICTIONS = [
    (1, 1, 0.5),
    (0, 1, 0.5),
    (1, 0, -0.0),
    (0, 0, 0.0),
    (1, 1, float("nan")),
    (0, 0, 1.5),
    (2, 1, 0.9),
    (1, None, 1.0),
]
_OBJECT_KEYS = [
    "models/model.bin",
    "models//v1/model.bin",
    "models/é/model.bin",
    "models/é/v9/",
    "models/é/v10/a/model.bin",
]

EDGE_CASE_ROWS = {
    "applications": _APPLICANTS,
    "new_applications": _APPLICANTS + _APPLICANTS[-4:],
    "loan_outcomes": [
        {
            "application_id": application_id,
            "reported_at": NOON + timedelta(days=day_offset),
            "kredit": label,
        }
        for application_id, day_offset, label in [
            (1, 5, "1"),
            (1, 5, "0"),
            (2, 5, "0"),
            (2, 6, "1.0"),
            (2, 7, "?"),
            (22, 1, "0"),
            (99, 1, "0"),
        ]
    ],
    "upload_files": [
        {
            "file_id": file_id,
            "file_name": "odd.csv",
            "uploaded_at": NOON,
            "csv_text": text,
        }
        for file_id, text in enumerate(_CSV_UPLOADS)
    ],
    "score_requests": [
        {"request_id": n, "received_at": NOON, "body_json": body}
        for n, body in enumerate(_REQUEST_BODIES)
    ]
    * 2,
    "holdout_scores": [
        {"evaluation_id": 1, "model_name": name, "fold_no": fold, "case_id": 1}
        | {"target_bad": label, "prediction": prediction, "prob_class_1": probability}
        for name, cases in (
            ("tied", _PREDICTIONS),
            ("Tied", _PREDICTIONS),
            ("one_optimized", _PREDICTIONS[:1]),
        )
        for label, prediction, probability in cases
        for fold in (0, 1)
    ],
    "runs": [
        _RUN | {"run_id": "a", "params": _ENTRIES, "run_tags": []},
        _RUN | {"run_id": "b", "run_tags": _ENTRIES},
        _RUN | {"run_id": "c", "started_at": NOON + timedelta(microseconds=1)},
    ],
    "run_metrics": [
        {
            "run_id": run_id,
            "metric_name": name,
            "metric_value": value,
            "step_no": step,
            "logged_at": NOON,
        }
        for run_id, value, step in [
            ("a", -0.5, 1),
            ("a", float("nan"), 2),
            ("a", None, 3),
            ("b", -0.5, 0),
            ("b", -0.7, 0),
        ]
        for name in ("roc_auc", "pr_auc", "ROC_AUC")
    ],
    "run_summaries": [
        {
            "summary_id": summary_id,
            "study_id": 1,
            "written_at": NOON,
            "summary_json": text,
        }
        for summary_id, text in enumerate(_SUMMARIES)
    ],
    "store_objects": [
        {"object_key": key, "size_bytes": 1, "modified_at": NOON}
        for key in _OBJECT_KEYS
    ],
    "model_terms": [
        {
            "term_id": 1001,
            "model_name": "best_model",
            "field_name": "laufzeit",
            "code_value": 4,
            "weight": 0.25,
            "fill_value": 4.0,
        },
        {
            "term_id": 1002,
            "model_name": "best_model",
            "field_name": "branch_id",
            "weight": 9.0,
            "fill_value": 1.0,
        },
    ],
    "model_leaves": [
        {
            "leaf_id": 1000 + i,
            "tree_no": 200,
            "leaf_value": 0.5,
            "tests": [split_condition],
        }
        for i, split_condition in enumerate(
            [
                None,
                {"field_name": "Hoehe", "threshold": 1.0, "at_most": False},
                {"field_name": "hoehe"},
            ]
        )
    ],
}
