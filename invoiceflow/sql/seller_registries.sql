-- REGON and the nine digits after the first 'BDO: ' of each seller.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id),
s as (
    select tc.till_id, p.regon, c.footer, strpos(c.footer, 'BDO: ') as pos
    from tc join companies c on c.company_id = tc.company_id left join parties p on p.party_id = c.party_id)
select till_id,
       case when trim(coalesce(regon, '')) <> '' then regon end as regon,
       case when pos > 0 and regexp_full_match(substr(footer, pos + 5, 9), '[0-9]{9}') then substr(footer, pos + 5, 9) end as bdo
from s
