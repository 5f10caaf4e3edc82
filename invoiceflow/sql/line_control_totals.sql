-- v1 control block: own line count plus added before-lines of back-office corrections, and own value by basis.
with docs as (
    select doc_id, 'backoffice' as source, is_net, doc_type = 'correction' as is_corr, is_advance from bo_headers
    union all select doc_id, 'pos', false, false, false from pos_register),
own as (select l.* from doc_lines l join docs d on l.doc_id = d.doc_id and l.source = d.source),
added as (
    select doc_id, count(*) as n from (
        select doc_id, position from own where source = 'backoffice'
        group by doc_id, position having bool_and(quantity >= 0)) group by doc_id),
s as (select doc_id, source, count(*) as n, sum(net) as sn, sum(gross) as sg from own group by doc_id, source)
select d.doc_id, d.source,
       (s.n + case when d.source = 'backoffice' and d.is_corr then coalesce(a.n, 0) else 0 end)::bigint as line_count,
       (case when d.is_net then s.sn else s.sg end)::decimal(19,2) as lines_value
from docs d join s on s.doc_id = d.doc_id and s.source = d.source
left join added a on a.doc_id = d.doc_id
where coalesce(d.is_advance, false) = false
