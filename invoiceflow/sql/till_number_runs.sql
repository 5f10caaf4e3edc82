-- Runs of consecutive document numbers per till, with missing and repeated numbers.
with numbers as (select till_id, link_no as no, count(*) as n from pos_register group by all),
grouped as (select *, no - row_number() over (partition by till_id order by no) as g from numbers),
runs as (select till_id, min(no) as first_no, max(no) as last_no, sum(n)::bigint as documents,
                count(*) filter (n > 1) as repeated from grouped group by till_id, g)
select *, coalesce(first_no - lag(last_no) over (partition by till_id order by first_no) - 1, 0)::bigint as missing_before
from runs
