-- Each trend rule's verdict for every symbol on the latest date.
SELECT dt, code, r1, r2, r3, r4, r5, r6, r7, r8, passed FROM (@@_snapshot_flags@@) x
