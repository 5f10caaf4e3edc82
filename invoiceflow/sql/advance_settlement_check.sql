-- Advances settled by no invoice or by several, with their balance over correction chains.
with recursive
points as (select doc_id, corrects_id as original from bo_headers where corrects_id in (select doc_id from bo_headers) and corrects_id <> 0),
up as (select original as root, doc_id from points where original not in (select doc_id from points)
       union all select up.root, p.doc_id from up join points p on p.original = up.doc_id),
later as (select root, sum(total) as changes from up join bo_headers using (doc_id) group by root),
named as (select distinct doc_id as settler, unnest(advances).advance_id as doc_id from bo_headers where doc_type = 'invoice'),
settled as (select doc_id, count(*) as n from named where settler <> doc_id group by doc_id)
select h.doc_id, case when trim(buyer_id) <> '' then buyer_id end as buyer_id, issued_at, coalesce(n, 0)::bigint as settled_by,
       case when n is null then 'open' else 'settled_twice' end as status, (total + coalesce(changes, 0))::decimal(19,2) as balance
from bo_headers h left join settled s on s.doc_id = h.doc_id left join later l on l.root = h.doc_id
where doc_type = 'invoice' and is_advance and coalesce(n, 0) <> 1
