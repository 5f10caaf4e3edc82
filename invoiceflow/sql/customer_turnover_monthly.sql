-- Documents, corrections and turnover per buyer and issue month.
with d as (
    select buyer_id, issued_at, doc_type = 'correction' as is_correction, total from bo_headers
    union all
    select buyer_id, try_strptime(issued_text, '%Y-%m-%d %H:%M:%S.%g'), type_code is distinct from 'F', total
    from pos_register)
select buyer_id, date_trunc('month', issued_at)::date as month, count(*)::bigint as documents,
       count(*) filter (where is_correction)::bigint as corrections, sum(total)::decimal(19,2) as total
from d where trim(coalesce(buyer_id, '')) <> ''
group by buyer_id, month
