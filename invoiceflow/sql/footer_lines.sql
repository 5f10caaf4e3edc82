-- Company footer of each till's seller, without a standing footer.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id)
select tc.till_id, 1 as position, c.footer as text
from tc join companies c on c.company_id = tc.company_id
where trim(coalesce(c.footer, '')) <> ''
