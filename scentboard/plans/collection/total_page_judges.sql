SELECT url, generate_subscripts(judges, 1)::INT AS judge_no, unnest(judges) AS judge
FROM (SELECT url, if(len(names) > 0, names, ['okänd']) AS judges FROM (${judge_panels}))
