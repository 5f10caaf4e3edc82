-- Identity block per document and version.
with tc as (
    select t.till_id, min(t.company_id) as company_id
    from (select company_id, unnest(till_ids) as till_id from companies where not is_deleted) t
    where t.till_id is not null group by t.till_id),
place as (
    select tc.till_id,
           case when trim(coalesce(c.issue_place, '')) <> '' then c.issue_place
                when trim(coalesce(p.city, '')) <> '' then p.city else c.city end as issue_place
    from tc join companies c on c.company_id = tc.company_id left join parties p on p.party_id = c.party_id),
d as (
    select doc_id, 'backoffice' as source, till_id, issued_at, sold_at, doc_number from bo_headers
    union all
    select doc_id, 'pos', till_id, try_strptime(issued_text, '%Y-%m-%d %H:%M:%S.%g'),
           try_strptime(sold_text, '%Y-%m-%d %H:%M:%S.%g'), doc_number from pos_register)
select d.doc_id, d.source, v.version, 'FA' as form_code, 'FA (' || v.version || ')' as system_code,
       '1-0E' as schema_version, v.version as variant, d.issued_at as created_at,
       'invoiceflow ' || d.source as system_info, 'PLN' as currency, d.issued_at::date as issue_date,
       pl.issue_place, rtrim(d.doc_number) as doc_number, d.sold_at::date as sale_date
from d left join place pl on pl.till_id = d.till_id cross join (values (1), (2)) v(version)
