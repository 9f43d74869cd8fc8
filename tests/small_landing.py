"""A made-up landing of two pulls that is small enough to work every result out by hand."""

import datetime as dt
import json

from syncframe.sources.landed import SCHEMAS


def day(text):
    return dt.date.fromisoformat(text)


def instant(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


FIRST, SECOND = (1, instant("2025-06-16T03:00")), (2, instant("2025-07-01T03:00"))


def entry(pull, page, pos, key, user, project, start, seconds, billable, **more):
    name, email = user
    return {
        "_id": key, "userId": name, "userName": name, "userEmail": email, "projectId": project, "projectName": project, "billable": billable,
        "timeInterval": (start, None, seconds), "pull_id": pull[0], "pulled_at": pull[1], "page": page, "pos": pos, **more,
    }


def planned(pull, pos, **values):
    return {"pull_id": pull[0], "pulled_at": pull[1], "page": 1, "pos": pos, "updatedAt": instant("2025-01-01"), "createdAt": instant("2025-01-01"), **values}


def clients(page_id, pull, records):
    body = json.dumps({"values": records, "nextCursor": None})
    return {"page_id": page_id, "collection": "clients", "pull_id": pull[0], "pulled_at": pull[1], "request_cursor": None, "body": body}


ANN, BOB = ("ann", "ann@x"), ("bob", "BOB@x")
MONDAY, TUESDAY, FRIDAY = "2025-06-09", "2025-06-10", "2025-06-20"
PEOPLE = [dict(id=1, email=" Ann@X", teamId=5, roleId=7, holidaysGroupId=3, isArchived=False, firstName="Ann", lastName="A", tags=[]),
          dict(id=2, email="bob@x", teamId=5, roleId=7, holidaysGroupId=3, isArchived=False, firstName="Bob", lastName="B", tags=[])]
PROJECTS = [dict(id=10, name="Alpha", budget=200.0, isArchived=False), dict(id=11, name="beta ", budget=None, isArchived=False)]

TABLES = {
    "time_entries": [
        entry(FIRST, 1, 0, "e1", ANN, "Alpha", f"{MONDAY}T09:00:00Z", 3600, True, billableAmount=50.0, tags=[("dev",)]),
        entry(FIRST, 1, 1, "e2", BOB, "Beta", f"{TUESDAY}T09:00:00Z", 7200, None),
        entry(FIRST, 1, 2, "e3", ANN, "Gone", f"{TUESDAY}T10:00:00Z", 1800, False),
        entry(FIRST, 2, 0, "e1", ANN, "Alpha", f"{MONDAY}T09:00:00Z", 3600, True, billableAmount=50.0, tags=[("dev",)]),
        entry(SECOND, 1, 0, "e1", ANN, "Alpha", f"{MONDAY}T09:00:00Z", 5400, True, billableAmount=75.0, tags=[("dev",)]),
        entry(SECOND, 1, 1, "e2", BOB, "Beta", f"{TUESDAY}T09:00:00Z", 7200, None),
        entry(SECOND, 1, 2, "e4", ANN, "Alpha", f"{FRIDAY}T09:00:00Z", 3600, False),
    ],
    "people": [planned(FIRST, 0, **PEOPLE[0]), planned(FIRST, 1, **PEOPLE[1]), planned(SECOND, 0, **PEOPLE[0] | {"lastName": "Adams"})],
    "projects": [planned(p, i, **row) for p in (FIRST, SECOND) for i, row in enumerate(PROJECTS)],
    "assignments": [
        planned(SECOND, i, id=20 + i, personId=1, projectId=10, roleId=7, startDate=day(MONDAY), endDate=day(end), minutesPerDay=m, isBillable=True, isNonWorkingDay=False)
        for i, (end, m) in enumerate([(TUESDAY, 300), (MONDAY, 240)])
    ],
    "time_offs": [planned(SECOND, 0, id=30, personId=1, kind="leave", startDate=day(FRIDAY), endDate=day(FRIDAY), minutesPerDay=480)],
    "roles": [planned(SECOND, 0, id=7, name="Developer", defaultHourCost=20.0, standardRate=60.0, isArchived=False)],
    "holidays": [planned(SECOND, 0, id=40, holidayGroupId=3, holidayGroupName="Here", name="Whit Monday", date=day(MONDAY))],
    "collection_pages": [
        clients(100, FIRST, [{"id": 1, "name": "One", "size": 5}, {"id": 2, "name": "Two", "size": None}]),
        clients(101, SECOND, [{"id": 2, "name": "Two", "updatedAt": "2025-06-20T00:00:00Z"}, {"id": 3, "name": "Three", "updatedAt": None}]),
        clients(102, SECOND, [{"id": 9, "name": "landed twice"}]),
    ],
    "feeds": [],
}


def land(spark, folder):
    for table, rows in TABLES.items():
        schema = SCHEMAS[table]
        data = [tuple(r.get(n) for n in schema.names) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    return str(folder)
